-- The recipes that are JSON arrays of objects, with their steps as a list.
SELECT recipe_name, steps
FROM (
    SELECT recipe_name, json_type(document) AS kind, json_extract(document, '$[*]') AS steps
    FROM (
        SELECT recipe_name, CASE WHEN json_valid(recipe_json) THEN recipe_json END AS document
        FROM recipes
    )
)
WHERE kind = 'ARRAY' AND len([step FOR step IN steps IF json_type(step) <> 'OBJECT']) = 0
