SELECT src_order, station_name, station_code, class_body_6 AS class_body, inspected_on, kind,
    decision, vehicle_id, first_reg_year, make, model, category_1 AS category,
    body_type_3 AS body_type
FROM fleet_trace
WHERE passes_2 AND passes_4
