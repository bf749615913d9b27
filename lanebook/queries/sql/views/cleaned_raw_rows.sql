-- The raw rows after the standard recipe.
SELECT station_name, station_code, employee_id, inspected_on, kind, decision, defects, vehicle_id,
    first_reg_year, make, model, make || '|' || model AS make_model, category, body_type
FROM (
    SELECT r.* REPLACE (
        coalesce(e3.to_value, e2.to_value, r.make) AS make, coalesce(e5.to_value, r.model) AS model
    )
    FROM raw_rows r
    LEFT JOIN edit_targets e2 ON e2.step = 'standard2' AND e2.from_value = r.make
    LEFT JOIN edit_targets e3
        ON e3.step = 'standard3' AND e3.from_value = coalesce(e2.to_value, r.make)
    LEFT JOIN edit_targets e5 ON e5.step = 'standard5' AND e5.from_value = r.model
)
WHERE model <> '' AND body_type <> ''
