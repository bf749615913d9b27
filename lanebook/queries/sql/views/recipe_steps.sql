SELECT recipe_name, generate_subscripts(steps, 1)::INT AS step_no, unnest(steps) AS step
FROM sound_recipes
