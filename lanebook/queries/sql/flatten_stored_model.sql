WITH lists AS (
    SELECT inspection_id, string_agg(DISTINCT defect_code, ';' ORDER BY defect_code) AS defects
    FROM stored_inspection_defects
    JOIN stored_defects USING (defect_id)
    GROUP BY inspection_id
)
SELECT inspection_id, station_name, station_code, employee_id, inspected_on, kind, decision,
    defects, vehicle_id, first_reg_year, make, model, category, body_type
FROM stored_inspections
LEFT JOIN stored_station_employees USING (station_employee_id)
LEFT JOIN stored_stations USING (station_id)
LEFT JOIN stored_vehicles USING (vehicle_id)
LEFT JOIN lists USING (inspection_id)
