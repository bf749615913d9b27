SELECT DISTINCT employee_id FROM usable_records WHERE employee_id IS NOT NULL
