SELECT 'stored' AS origin, inspection_id AS source_id, vehicle_id, decision, inspected_on, kind
FROM stored_inspections
UNION ALL
SELECT 'new', src_order, vehicle_id, decision, inspected_on, kind FROM inspection_records
