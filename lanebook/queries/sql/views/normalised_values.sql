-- The rows of the seven tables that the cleaned records give, each as JSON of its natural values.
WITH stations AS (
    SELECT DISTINCT station_name, station_code FROM cleaned_records
), inspections AS (
    SELECT DISTINCT station_code, employee_id, vehicle_id, inspected_on,
        json_array(employee_id, json_array(s.station_name, station_code)) AS post,
        json_array(post, vehicle_id, decision, inspected_on, kind) AS inspection
    FROM cleaned_records
    JOIN stations s USING (station_code)
    WHERE employee_id IS NOT NULL
)
SELECT 'vehicles' AS table_name, vehicle_id::VARCHAR AS identity FROM cleaned_vehicles
UNION SELECT 'employees', employee_id::VARCHAR FROM cleaned_records WHERE employee_id IS NOT NULL
UNION SELECT 'stations', json_array(station_name, station_code)::VARCHAR FROM stations
UNION SELECT 'station_employees', post::VARCHAR FROM inspections
UNION SELECT 'inspections', inspection::VARCHAR FROM inspections
UNION SELECT 'defects', defect_code FROM usable_defect_entries
UNION SELECT 'inspection_defects', json_array(defect_code, inspection)::VARCHAR
    FROM usable_defect_entries
    JOIN inspections USING (station_code, employee_id, vehicle_id, inspected_on)
