WITH codes AS (
    SELECT defect_code, min((src_order, code_no)) AS code_order
    FROM usable_defect_entries
    GROUP BY defect_code
), links AS (
    SELECT i.*, defect_code,
        bool_or(e.decision IS NOT DISTINCT FROM i.decision AND e.kind IS NOT DISTINCT FROM i.kind)
            AS exact_match,
        min(src_order) AS first_seen
    FROM usable_defect_entries e
    JOIN keyed_inspections i USING (station_code, employee_id, vehicle_id, inspected_on)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_seen, code_order, inspection_id) AS inspection_defect_id,
    * EXCLUDE (first_seen, code_order, inspection_id)
FROM links
JOIN codes USING (defect_code)
