SELECT *, false AS is_new FROM stored_defects
UNION ALL
SELECT
    (SELECT coalesce(max(defect_id), 0) FROM stored_defects)
        + row_number() OVER (ORDER BY min((src_order, code_no))),
    defect_code, true
FROM usable_defect_entries
ANTI JOIN stored_defects USING (defect_code)
GROUP BY defect_code
