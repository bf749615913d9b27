WITH judged AS (
    SELECT recipe_name,
        coalesce((step ->> 'op') IN (
            'core/mass-edit', 'core/column-addition', 'core/column-removal', 'core/row-removal'
        ), false) AS known,
        (step ->> '$.engineConfig.mode') <> 'row-based'
            OR (step ->> 'op') <> 'core/row-removal'
                AND json_array_length(step, '$.engineConfig.facets') > 0
            OR list_contains(flatten([
                step ->> '$.edits[*].fromBlank',
                step ->> '$.edits[*].fromError',
                step ->> '$.engineConfig.facets[*].selectError',
                step ->> '$.engineConfig.facets[*].omitBlank',
                step ->> '$.engineConfig.facets[*].omitError'
            ]), 'true') AS unsupported
    FROM recipe_steps
), conflicts AS (
    SELECT recipe_name
    FROM edit_entries
    WHERE from_value IS NOT NULL
    GROUP BY recipe_name, step_no, from_value
    HAVING count(DISTINCT to_value) > 1
), counts AS (
    SELECT recipe_name, len(steps)::INT AS n_steps,
        (SELECT count(*) FROM judged j WHERE j.recipe_name = r.recipe_name AND NOT known)::INT
            AS n_unknown,
        (
            SELECT count(*) FROM judged j
            WHERE j.recipe_name = r.recipe_name AND known AND unsupported
        )::INT AS n_unsupported,
        (SELECT count(*) FROM conflicts c WHERE c.recipe_name = r.recipe_name)::INT AS n_conflicts
    FROM sound_recipes r
)
SELECT recipe_name, n_steps, n_unknown, n_unsupported, n_conflicts,
    coalesce(n_unknown + n_unsupported + n_conflicts = 0, false) AS valid
FROM recipes
LEFT JOIN counts USING (recipe_name)
