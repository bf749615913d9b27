SELECT vehicle_id, src_order AS first_src_order, make, model, first_reg_year, category, body_type
FROM usable_records
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY src_order) = 1
