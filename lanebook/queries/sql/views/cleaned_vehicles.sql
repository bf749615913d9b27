SELECT vehicle_id, make, model, first_reg_year, category, body_type
FROM cleaned_records
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY src_order) = 1
