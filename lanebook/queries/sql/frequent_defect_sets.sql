-- Each frequent set grows by one later code of the same basket at a time.
WITH RECURSIVE items AS (
    SELECT DISTINCT src_order, defect_code, count(DISTINCT src_order) OVER () AS n_baskets
    FROM defect_entries
    WHERE defect_code <> ''
), found AS (
    SELECT DISTINCT src_order, n_baskets, []::VARCHAR[] AS defect_codes FROM items
    UNION ALL
    SELECT src_order, i.n_baskets, defect_codes || [defect_code]
    FROM found
    JOIN items i USING (src_order)
    WHERE defect_code > coalesce(defect_codes[-1], '')
    QUALIFY 500 * count(*) OVER (PARTITION BY defect_codes, defect_code)
        >= greatest(i.n_baskets, 500 * 10)
)
SELECT defect_codes, len(defect_codes)::INT AS n_codes, count(*) AS n,
    count(*) / n_baskets AS support
FROM found
WHERE len(defect_codes) > 1
GROUP BY defect_codes, n_baskets
