SELECT * FROM exported_rows
