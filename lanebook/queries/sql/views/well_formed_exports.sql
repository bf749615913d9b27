SELECT body.*, head.fields AS header
FROM exported_fields body
JOIN exported_fields head ON head.file_name = body.file_name AND head.line_no = 1
WHERE body.line_no > 1 AND len(body.fields) = len(head.fields)
