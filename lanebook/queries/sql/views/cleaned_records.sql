SELECT src_order, station_name, station_code, employee_id, inspected_on, kind, decision, defects,
    vehicle_id, first_reg_year, make_3 AS make, model_5 AS model,
    make_3 || '|' || model_5 AS make_model, category, body_type
FROM standard_trace
WHERE model_5 <> '' AND body_type <> ''
