WITH flagged AS (
    SELECT *,
        coalesce(sum(len(regexp_extract_all(content, '"'))) OVER (
            PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) % 2 = 0 AS starts_record
    FROM first_delivery_lines
    WHERE loadable
), numbered AS (
    SELECT *, sum(starts_record::INT) OVER (PARTITION BY file_name ORDER BY line_no) AS record_no
    FROM flagged
), records AS (
    SELECT file_name, header, expected, min(line_no) AS line_no, count(*)::INT AS n_lines,
        string_agg(content, chr(10) ORDER BY numbered.line_no) || ',' AS whole
    FROM numbered
    GROUP BY file_name, header, expected, record_no
), split AS (
    SELECT *, [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(whole, '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM records
    WHERE regexp_full_match(whole, '(("([^"]|"")*"|[^",]*),)+')
), bound AS (
    SELECT file_name, line_no, n_lines, [
        nullif(regexp_replace(
            fields[list_position(header, name)], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ), '') FOR name IN expected
    ] AS c
    FROM split
    WHERE len(fields) = len(header)
)
SELECT file_name, line_no, n_lines, c[1] AS station_name, c[2] AS station_code, c[3] AS employee_id,
    c[4] AS inspected_on, c[5] AS kind, c[6] AS decision, c[7] AS defects, c[8] AS vehicle_id,
    c[9] AS first_reg_year, c[10] AS make, c[11] AS model, c[12] AS category, c[13] AS body_type
FROM bound
