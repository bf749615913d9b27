WITH header_names AS (
    SELECT DISTINCT unnest(fields) AS header_name FROM exported_fields WHERE line_no = 1
), cells AS (
    SELECT header_name, fields[list_position(header, header_name)] AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS header_name FROM well_formed_exports)
)
SELECT header_name,
    count(*) FILTER (cell IN ('', 'NA')) AS n_missing,
    count(*) FILTER (cell NOT IN ('', 'NA')) AS n_values,
    count(try_cast(regexp_extract(cell, '^-?[0-9]+$') AS BIGINT)) AS n_integers,
    count(*) FILTER (regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) AS n_numbers,
    count(try_cast(regexp_extract(cell, '^\d{4}-\d{2}-\d{2}$') AS DATE)) FILTER (cell >= '0001')
        AS n_dates,
    CASE n_values
        WHEN 0 THEN 'string'
        WHEN n_integers THEN 'bigint'
        WHEN n_numbers THEN 'double'
        WHEN n_dates THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM header_names
LEFT JOIN cells USING (header_name)
GROUP BY header_name
