SELECT row_number() OVER (ORDER BY min(src_order), station_id) AS station_employee_id,
    employee_id, station_id, s.station_name, station_code
FROM usable_records
JOIN keyed_stations s USING (station_code)
WHERE employee_id IS NOT NULL
GROUP BY employee_id, station_id, s.station_name, station_code
