SELECT src_order, i.employee_id IS NOT NULL AS linked, i.station_name, i.decision, i.kind
FROM usable_records r
LEFT JOIN keyed_inspections i
    ON i.station_code = r.station_code AND i.employee_id = r.employee_id
    AND i.vehicle_id = r.vehicle_id AND i.inspected_on = r.inspected_on
    AND i.decision IS NOT DISTINCT FROM r.decision AND i.kind IS NOT DISTINCT FROM r.kind
