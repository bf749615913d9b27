-- Each record with its make and model after the two steps of the catalogue recipe.
SELECT r.*, coalesce(e1.to_value, make) AS make_1, coalesce(e2.to_value, model) AS model_2
FROM inspection_records r
LEFT JOIN edit_targets e1 ON e1.step = 'catalogue1' AND e1.from_value = make
LEFT JOIN edit_targets e2 ON e2.step = 'catalogue2' AND e2.from_value = model
