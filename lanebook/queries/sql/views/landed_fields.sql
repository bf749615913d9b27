-- Each delivered line with its unquoted fields, which are null if the quoting is broken.
SELECT *,
    CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM (
    SELECT *,
        regexp_replace(
            CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END,
            '\r$', ''
        ) AS content
    FROM landing_lines
)
