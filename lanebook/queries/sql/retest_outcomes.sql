SELECT src_order, vehicle_id, station_code,
    lead(src_order) OVER history AS next_src_order,
    (lead(inspection_day) OVER history - inspection_day)::INT AS days_between,
    lead(station_code) OVER history <> station_code AS switched,
    lead(decision) OVER history = 'KORRAS' AS passed
FROM (
    SELECT min(src_order) AS src_order, vehicle_id, station_code, inspection_day, kind, decision
    FROM dated_records
    WHERE vehicle_id IS NOT NULL AND station_code IS NOT NULL
        AND decision IS NOT NULL AND inspection_day IS NOT NULL
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY vehicle_id ORDER BY inspection_day, src_order)
QUALIFY decision <> 'KORRAS'
