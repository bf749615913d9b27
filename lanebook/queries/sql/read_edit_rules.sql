SELECT * FROM edit_entries
