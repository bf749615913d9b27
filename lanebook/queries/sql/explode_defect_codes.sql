SELECT src_order, code_no, defect_code FROM usable_defect_entries
