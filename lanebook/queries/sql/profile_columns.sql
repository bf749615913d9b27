WITH record_columns AS (
    SELECT column_name,
        CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END
            AS data_type
    FROM (DESCRIBE SELECT * EXCLUDE (src_order) FROM inspection_records)
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM usable_records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_order))))
)
SELECT column_name, data_type, count(src_order) AS n, count(src_order) - count(cell) AS n_missing,
    min(number) AS min_value, quantile_cont(number, 0.25) AS q1,
    quantile_cont(number, 0.5) AS median, avg(number) AS mean,
    quantile_cont(number, 0.75) AS q3, max(number) AS max_value
FROM (
    SELECT *, CASE WHEN data_type <> 'string' THEN cell::DOUBLE END AS number
    FROM record_columns
    LEFT JOIN cells USING (column_name)
)
GROUP BY column_name, data_type
