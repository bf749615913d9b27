WITH categories AS (
    SELECT category, count(*) AS n, sum(count(*)) OVER () AS n_all
    FROM usable_records
    GROUP BY category
), lumped AS (
    SELECT CASE WHEN 50 * n < n_all THEN 'Muud' ELSE category END AS category,
        n_all, sum(n)::BIGINT AS n
    FROM categories
    GROUP BY 1, 2
)
SELECT category, n, n / n_all AS share,
    printf('%.1f%%', round_even(1000 * n / n_all, 0) / 10) AS label,
    coalesce(legend, category) AS legend,
    (row_number() OVER (ORDER BY n DESC, category))::INT AS sort_no
FROM lumped
LEFT JOIN category_labels USING (category)
