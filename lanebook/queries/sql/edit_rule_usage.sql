WITH seen AS (
    SELECT 'standard2' AS step, make AS cell FROM standard_trace
    UNION ALL SELECT 'standard3', make_2 FROM standard_trace
    UNION ALL SELECT 'standard5', model FROM standard_trace
    UNION ALL SELECT 'catalogue1', make FROM inspection_records
    UNION ALL SELECT 'catalogue2', model FROM inspection_records
)
SELECT recipe_name, step_no, from_value, to_value, count(cell) AS n_hits
FROM edit_targets e
LEFT JOIN seen ON seen.step = e.step AND cell = from_value
WHERE recipe_name IN ('standard', 'catalogue')
GROUP BY ALL
