WITH RECURSIVE rules AS (
    SELECT header_name, from_value,
        first(to_value ORDER BY recipe_name DESC, to_value DESC) AS to_value
    FROM edit_entries
    WHERE header_name IN ('MARK', 'MUDEL') AND from_value <> to_value
    GROUP BY header_name, from_value
), walks AS (
    SELECT header_name, from_value, to_value AS reached, [from_value] AS passed FROM rules
    UNION ALL
    SELECT w.header_name, w.from_value, r.to_value, w.passed || [w.reached]
    FROM walks w JOIN rules r ON r.header_name = w.header_name AND r.from_value = w.reached
    WHERE NOT list_contains(w.passed, w.reached)
), ends AS (
    SELECT *, list_contains(passed, reached) AS loops
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY header_name, from_value ORDER BY len(passed) DESC) = 1
), cells AS (
    SELECT 'MARK' AS header_name, make AS from_value, count(*) AS n
    FROM inspection_records GROUP BY make
    UNION ALL
    SELECT 'MUDEL', model, count(*) FROM inspection_records GROUP BY model
)
SELECT header_name, from_value,
    CASE WHEN NOT loops THEN reached END AS final_value,
    CASE WHEN NOT loops THEN len(passed)::INT END AS hops,
    loops, coalesce(n, 0) AS n_records
FROM ends
LEFT JOIN cells USING (header_name, from_value)
