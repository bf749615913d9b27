SELECT src_order, i.employee_id IS NOT NULL AS linked, i.station_name, i.decision, i.kind
FROM usable_records
LEFT JOIN keyed_inspections i USING (station_code, employee_id, vehicle_id, inspected_on)
