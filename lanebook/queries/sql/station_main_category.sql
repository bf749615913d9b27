SELECT * FROM main_categories
