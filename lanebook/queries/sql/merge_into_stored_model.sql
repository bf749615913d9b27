WITH posts AS (
    SELECT station_employee_id,
        json_array(employee_id, json_array(station_name, station_code)) AS post
    FROM stored_station_employees JOIN stored_stations USING (station_id)
), inspections AS (
    SELECT inspection_id, json_array(post, vehicle_id, decision, inspected_on, kind) AS inspection
    FROM stored_inspections JOIN posts USING (station_employee_id)
), stored_values AS (
    SELECT 'vehicles' AS table_name, vehicle_id::VARCHAR AS identity FROM stored_vehicles
    UNION ALL SELECT 'employees', employee_id::VARCHAR FROM stored_employees
    UNION ALL SELECT 'stations', json_array(station_name, station_code)::VARCHAR
        FROM stored_stations
    UNION ALL SELECT 'defects', defect_code FROM stored_defects
    UNION ALL SELECT 'station_employees', post::VARCHAR
        FROM stored_station_employees LEFT JOIN posts USING (station_employee_id)
    UNION ALL SELECT 'inspections', inspection::VARCHAR
        FROM stored_inspections LEFT JOIN inspections USING (inspection_id)
    UNION ALL SELECT 'inspection_defects', json_array(defect_code, inspection)::VARCHAR
        FROM stored_inspection_defects
        LEFT JOIN stored_defects USING (defect_id)
        LEFT JOIN inspections USING (inspection_id)
), merged AS (
    SELECT table_name, false AS added FROM stored_values
    UNION ALL
    SELECT table_name, true
    FROM (SELECT * FROM normalised_values EXCEPT SELECT * FROM stored_values)
)
SELECT table_name, count(*) FILTER (NOT added) AS n_before, count(*) FILTER (added) AS n_added,
    count(added) AS n_after
FROM model_tables
LEFT JOIN merged USING (table_name)
GROUP BY table_name
