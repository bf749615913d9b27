-- One row per record and stripped entry of its defect list.
SELECT *,
    generate_subscripts(string_split(defects, ';'), 1)::INT AS code_no,
    regexp_replace(
        unnest(string_split(defects, ';')), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    ) AS defect_code
FROM inspection_records
