WITH failures AS (
    SELECT category, count(*) AS n_failures
    FROM inspection_records WHERE decision <> 'KORRAS' GROUP BY category
), codes AS (
    SELECT category, defect_code, count(DISTINCT src_order) AS n
    FROM defect_entries WHERE decision <> 'KORRAS' AND defect_code <> '' GROUP BY ALL
)
SELECT c.category,
    (row_number() OVER (PARTITION BY c.category ORDER BY n DESC, defect_code))::INT AS rank_no,
    defect_code, n, n / n_failures AS share
FROM codes c
JOIN failures f ON f.category IS NOT DISTINCT FROM c.category
QUALIFY rank_no <= 10
