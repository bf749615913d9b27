SELECT file_name, line_no, c[1] AS station_name, c[2] AS station_code,
    try_cast(regexp_extract(c[3], '^-?[0-9]+$') AS BIGINT) AS employee_id,
    c[4] AS inspected_on, c[5] AS kind, c[6] AS decision, c[7] AS defects,
    try_cast(regexp_extract(c[8], '^-?[0-9]+$') AS BIGINT) AS vehicle_id,
    try_cast(regexp_extract(c[9], '^-?[0-9]+$') AS INT) AS first_reg_year,
    c[10] AS make, c[11] AS model, c[14] AS make_model, c[12] AS category, c[13] AS body_type,
    (list_count([c[3], c[8], c[9]]) - list_count([employee_id, vehicle_id, first_reg_year]))::INT
        AS n_bad_numbers
FROM (
    SELECT file_name, line_no,
        [nullif(nullif(fields[list_position(header, name)], ''), 'NA') FOR name IN wanted] AS c
    FROM (
        SELECT *, (SELECT expected || ['mark&model'] FROM record_headers) AS wanted
        FROM well_formed_exports
    )
)
