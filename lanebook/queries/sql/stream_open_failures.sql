SELECT vehicle_id, count(*) AS n_failures, min(inspection_day) AS open_since,
    max(inspection_day) AS last_failed_on,
    last(station_code ORDER BY inspection_day, src_order) AS station_code
FROM (
    SELECT *
    FROM dated_records
    WHERE vehicle_id IS NOT NULL AND decision IS NOT NULL AND inspection_day IS NOT NULL
    QUALIFY bool_and(decision <> 'KORRAS')
        OVER (PARTITION BY vehicle_id ORDER BY inspection_day DESC, src_order DESC)
)
GROUP BY vehicle_id
