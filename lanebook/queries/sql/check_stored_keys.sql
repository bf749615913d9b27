WITH cells (table_name, column_name, check_kind, cells) AS (
    SELECT 'vehicles', 'vehicle_id', 'primary', list(vehicle_id::VARCHAR) FROM stored_vehicles
    UNION ALL SELECT 'stations', 'station_id', 'primary', list(station_id) FROM stored_stations
    UNION ALL SELECT 'stations', 'station_code', 'unique', list(station_code) FROM stored_stations
    UNION ALL SELECT 'employees', 'employee_id', 'primary', list(employee_id) FROM stored_employees
    UNION ALL SELECT 'defects', 'defect_id', 'primary', list(defect_id) FROM stored_defects
    UNION ALL SELECT 'defects', 'defect_code', 'unique', list(defect_code) FROM stored_defects
    UNION ALL
    SELECT 'station_employees', unnest(['station_employee_id', 'employee_id', 'station_id']),
        unnest(['primary', 'foreign', 'foreign']),
        unnest([list(station_employee_id), list(employee_id), list(station_id)])
    FROM stored_station_employees
    UNION ALL
    SELECT 'inspections', unnest(['inspection_id', 'station_employee_id', 'vehicle_id']),
        unnest(['primary', 'foreign', 'foreign']),
        unnest([list(inspection_id), list(station_employee_id), list(vehicle_id)])
    FROM stored_inspections
    UNION ALL
    SELECT 'inspection_defects', unnest(['inspection_defect_id', 'defect_id', 'inspection_id']),
        unnest(['primary', 'foreign', 'foreign']),
        unnest([list(inspection_defect_id), list(defect_id), list(inspection_id)])
    FROM stored_inspection_defects
), uses AS (
    SELECT * REPLACE (unnest(cells) AS cells) FROM cells
), dangling AS (
    SELECT table_name, column_name, count(cells) AS n
    FROM uses
    ANTI JOIN (SELECT * FROM uses WHERE check_kind = 'primary') USING (column_name, cells)
    GROUP BY ALL
)
SELECT 'stored_' || table_name AS table_name, column_name, check_kind,
    coalesce(len(cells), 0) AS n_rows,
    coalesce(len(cells) - list_count(cells), 0) AS n_null,
    coalesce(
        CASE WHEN check_kind = 'foreign' THEN n
            ELSE list_count(cells) - len(list_distinct(cells)) END, 0
    ) AS n_violations
FROM cells
LEFT JOIN dangling USING (table_name, column_name)
