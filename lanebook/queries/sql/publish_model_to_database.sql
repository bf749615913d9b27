WITH stored_rows (table_name, id, numbers, texts) AS (
    SELECT 'vehicles', vehicle_id, [first_reg_year], [make, model, category, body_type]
        FROM stored_vehicles
    UNION ALL SELECT 'stations', station_id, [], [station_name, station_code] FROM stored_stations
    UNION ALL SELECT 'employees', employee_id, [], [] FROM stored_employees
    UNION ALL SELECT 'station_employees', station_employee_id, [employee_id, station_id], []
        FROM stored_station_employees
    UNION ALL SELECT 'inspections', inspection_id, [station_employee_id, vehicle_id],
        [decision, inspected_on, kind] FROM stored_inspections
    UNION ALL SELECT 'defects', defect_id, [], [defect_code] FROM stored_defects
    UNION ALL SELECT 'inspection_defects', inspection_defect_id, [defect_id, inspection_id], []
        FROM stored_inspection_defects
)
SELECT table_name, count(id) AS n_rows,
    coalesce(sum(len(numbers) + len(texts) - list_count(numbers) - list_count(texts)), 0)::BIGINT
        AS n_null_cells,
    coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS n_text_chars,
    max(id) AS max_id
FROM model_tables
LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name
