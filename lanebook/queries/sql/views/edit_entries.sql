-- Every spelling that a mass edit lists.
SELECT recipe_name, step_no, edit_no,
    generate_subscripts(edit ->> '$.from[*]', 1)::INT AS from_no,
    header_name,
    unnest(edit ->> '$.from[*]') AS from_value,
    edit ->> 'to' AS to_value
FROM (
    SELECT recipe_name, step_no, step ->> 'columnName' AS header_name,
        generate_subscripts(json_extract(step, '$.edits[*]'), 1)::INT AS edit_no,
        unnest(json_extract(step, '$.edits[*]')) AS edit
    FROM recipe_steps
    WHERE (step ->> 'op') = 'core/mass-edit'
)
