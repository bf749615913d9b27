WITH deliveries AS (
    SELECT file_name, landed_at, any_value(fields) FILTER (line_no = 1) AS header,
        list(len(fields)) FILTER (line_no > 1) AS widths,
        list((line_no, line) ORDER BY line_no) AS whole,
        (SELECT expected FROM record_headers) AS expected
    FROM landed_fields
    GROUP BY file_name, landed_at
)
SELECT file_name,
    (row_number() OVER arrivals)::INT AS delivery_no,
    coalesce(len(widths), 0) AS n_lines,
    coalesce(len([width FOR width IN widths IF width = len(header)]), 0) AS n_well_formed,
    list_sort([name FOR name IN expected IF NOT list_contains(coalesce(header, []), name)])
        AS missing_columns,
    list_sort(list_distinct(
        [name FOR name IN coalesce(header, []) IF NOT list_contains(expected, name)]
    )) AS extra_columns,
    whole = first_value(whole) OVER arrivals AS same_as_first
FROM deliveries
WINDOW arrivals AS (PARTITION BY file_name ORDER BY landed_at)
