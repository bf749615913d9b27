SELECT src_order, rule_name
FROM (
    SELECT src_order,
        coalesce(model, '') = '' AS blank_model,
        coalesce(body_type, '') = '' AS blank_body_type,
        station_code IS NULL AS no_station,
        employee_id IS NULL AS no_employee,
        vehicle_id IS NULL AS no_vehicle,
        decision IS NULL AS no_decision,
        inspected_on IS NULL AS no_date,
        inspected_on IS NOT NULL AND inspection_day IS NULL AS bad_date
    FROM dated_records
)
UNPIVOT (broken FOR rule_name IN (
    blank_model, blank_body_type, no_station, no_employee, no_vehicle, no_decision, no_date,
    bad_date
))
WHERE broken
