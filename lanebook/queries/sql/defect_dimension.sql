SELECT row_number() OVER (ORDER BY min((src_order, code_no))) AS defect_id, defect_code
FROM usable_defect_entries
GROUP BY defect_code
