-- The lines below the header of each file's earliest delivery.
SELECT body.*, head.fields AS header, (SELECT expected FROM record_headers) AS expected,
    coalesce(list_has_any(head.fields, (SELECT expected FROM record_headers)), false) AS loadable
FROM landed_fields body
JOIN (SELECT file_name, min(landed_at) AS landed_at FROM landing_lines GROUP BY ALL) earliest
    USING (file_name, landed_at)
LEFT JOIN landed_fields head
    ON (head.file_name, head.landed_at, head.line_no) = (body.file_name, body.landed_at, 1)
WHERE body.line_no > 1
