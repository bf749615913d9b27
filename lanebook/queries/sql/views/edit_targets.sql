SELECT DISTINCT recipe_name, step_no, recipe_name || step_no AS step, from_value, to_value
FROM edit_entries
