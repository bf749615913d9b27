WITH inspections AS (
    SELECT true AS is_old, station_code, employee_id, vehicle_id, decision, inspected_on, kind
    FROM stored_inspections
    JOIN stored_station_employees USING (station_employee_id)
    JOIN stored_stations USING (station_id)
    UNION
    SELECT false, station_code, employee_id, vehicle_id, decision, inspected_on, kind
    FROM inspection_records
)
SELECT station_code,
    CASE WHEN bool_and(is_old) THEN 'old_only' WHEN bool_or(is_old) THEN 'both' ELSE 'new_only' END
        AS presence,
    count(*) FILTER (is_old) AS n_old,
    count(*) FILTER (NOT is_old) AS n_new,
    avg((decision <> 'KORRAS')::INT) FILTER (is_old) AS rate_old,
    avg((decision <> 'KORRAS')::INT) FILTER (NOT is_old) AS rate_new
FROM inspections
WHERE station_code IS NOT NULL AND employee_id IS NOT NULL
GROUP BY station_code
