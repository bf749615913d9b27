WITH old AS (
    SELECT vehicle_id, inspection_day, station_code
    FROM dated_inspections
    JOIN stored_station_employees USING (station_employee_id)
    JOIN stored_stations USING (station_id)
    WHERE station_code IS NOT NULL
    QUALIFY 1 = row_number()
        OVER (PARTITION BY vehicle_id ORDER BY inspection_day DESC, station_code)
), new AS (
    SELECT vehicle_id, r.station_code
    FROM dated_records r LEFT JOIN old USING (vehicle_id)
    WHERE vehicle_id IS NOT NULL AND r.station_code IS NOT NULL
        AND r.inspection_day > coalesce(old.inspection_day, '-infinity')
    QUALIFY 1 = row_number()
        OVER (PARTITION BY vehicle_id ORDER BY r.inspection_day, r.station_code)
)
SELECT old.station_code AS from_station, new.station_code AS to_station, count(*) AS n_vehicles,
    count(*) / sum(count(*)) OVER (PARTITION BY old.station_code) AS share
FROM old FULL JOIN new USING (vehicle_id)
GROUP BY old.station_code, new.station_code
