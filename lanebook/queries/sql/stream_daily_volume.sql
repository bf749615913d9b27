SELECT station_code, inspection_day, count(*) AS n,
    count(*) FILTER (decision <> 'KORRAS') AS n_failed
FROM (
    SELECT DISTINCT station_code, employee_id, vehicle_id, decision, inspection_day, kind
    FROM dated_records
    WHERE inspection_day IS NOT NULL
)
GROUP BY station_code, inspection_day
