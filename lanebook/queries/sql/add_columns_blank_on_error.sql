SELECT file_name, line_no, first_reg_year, inspected_on, defects,
    CASE WHEN regexp_full_match(first_reg_year, '-?\d+') THEN try_cast(first_reg_year AS INT) END
        AS reg_year,
    CASE WHEN regexp_full_match(inspected_on, '\d{4}-\d{2}-\d{2}') AND inspected_on >= '0001'
        THEN try_cast(year(try_cast(inspected_on AS DATE)) - reg_year AS INT) END AS age,
    len(string_split(defects, ';')) / nullif(age, 0) AS defects_per_year
FROM raw_rows
