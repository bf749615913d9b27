SELECT row_number() OVER (ORDER BY src_order) AS row_id, * FROM usable_records
