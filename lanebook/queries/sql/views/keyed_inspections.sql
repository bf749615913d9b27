-- Inspections are numbered by first appearance, and copies under several names by their station.
SELECT row_number() OVER (ORDER BY first_seen, station_id) AS inspection_id,
    * EXCLUDE (first_seen, station_id)
FROM (
    SELECT s.station_name, station_code, employee_id, vehicle_id, decision, inspected_on, kind,
        station_id, min(src_order) AS first_seen
    FROM usable_records
    JOIN keyed_stations s USING (station_code)
    WHERE employee_id IS NOT NULL
    GROUP BY ALL
)
