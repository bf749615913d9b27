SELECT * FROM cleaned_raw_rows
