SELECT file_name, line_no,
    CASE
        WHEN NOT loadable THEN 'header'
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) < len(header) THEN 'too_few_fields'
        WHEN len(fields) > len(header) THEN 'too_many_fields'
    END AS reason,
    CASE WHEN loadable THEN len(fields)::INT END AS n_fields
FROM first_delivery_lines
WHERE reason IS NOT NULL
