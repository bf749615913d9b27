WITH deliveries AS (
    SELECT file_name, landed_at,
        row_number() OVER (PARTITION BY file_name ORDER BY landed_at)::INT AS delivery_no
    FROM (SELECT DISTINCT file_name, landed_at FROM landing_lines)
), contents AS (
    SELECT file_name, delivery_no, [
        nullif(regexp_replace(
            body.fields[list_position(head.fields, name)],
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ), '') FOR name IN expected
    ] AS c
    FROM landed_fields body
    JOIN landed_fields head USING (file_name, landed_at)
    JOIN deliveries USING (file_name, landed_at)
    CROSS JOIN record_headers
    WHERE head.line_no = 1 AND body.line_no > 1
        AND list_has_any(head.fields, expected) AND len(body.fields) = len(head.fields)
), counted AS (
    SELECT file_name, delivery_no, c, count(*) AS n FROM contents GROUP BY ALL
), applied AS (
    SELECT file_name, delivery_no,
        lead(delivery_no) OVER (PARTITION BY file_name ORDER BY delivery_no) AS next_no
    FROM (SELECT DISTINCT file_name, delivery_no FROM counted)
), replaced AS (
    SELECT file_name, next_no AS delivery_no, c, n
    FROM counted JOIN applied USING (file_name, delivery_no)
    WHERE next_no IS NOT NULL
)
SELECT file_name, delivery_no, c[1] AS station_name, c[2] AS station_code, c[3] AS employee_id,
    c[4] AS inspected_on, c[5] AS kind, c[6] AS decision, c[7] AS defects, c[8] AS vehicle_id,
    c[9] AS first_reg_year, c[10] AS make, c[11] AS model, c[12] AS category, c[13] AS body_type,
    coalesce(replaced.n, 0) AS n_before, coalesce(counted.n, 0) AS n_after
FROM counted FULL JOIN replaced USING (file_name, delivery_no, c)
WHERE n_before <> n_after
