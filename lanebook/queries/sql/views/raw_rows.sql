SELECT file_name, line_no, c[1] AS station_name, c[2] AS station_code, c[3] AS employee_id,
    c[4] AS inspected_on, c[5] AS kind, c[6] AS decision, c[7] AS defects, c[8] AS vehicle_id,
    c[9] AS first_reg_year, c[10] AS make, c[11] AS model, c[12] AS category, c[13] AS body_type
FROM (
    SELECT file_name, line_no, [
        nullif(regexp_replace(
            fields[list_position(header, name)], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ), '') FOR name IN expected
    ] AS c
    FROM first_delivery_lines
    WHERE loadable AND len(fields) = len(header)
)
