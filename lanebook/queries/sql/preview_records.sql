SELECT (row_number() OVER (ORDER BY src_order))::INT AS row_no, *
FROM cleaned_records
QUALIFY row_no <= 6
