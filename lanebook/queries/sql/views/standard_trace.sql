-- Each record with its make and model after the steps 2, 3 and 5 of the standard recipe.
SELECT r.*,
    coalesce(e2.to_value, make) AS make_2,
    coalesce(e3.to_value, e2.to_value, make) AS make_3,
    coalesce(e5.to_value, model) AS model_5
FROM inspection_records r
LEFT JOIN edit_targets e2 ON e2.step = 'standard2' AND e2.from_value = make
LEFT JOIN edit_targets e3 ON e3.step = 'standard3' AND e3.from_value = coalesce(e2.to_value, make)
LEFT JOIN edit_targets e5 ON e5.step = 'standard5' AND e5.from_value = model
