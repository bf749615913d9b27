SELECT station_employee_id, vehicle_id, decision, inspected_on, kind
FROM stored_station_employees
JOIN stored_stations USING (station_id)
JOIN usable_records USING (station_code, employee_id)
EXCEPT
SELECT station_employee_id, vehicle_id, decision, inspected_on, kind FROM stored_inspections
