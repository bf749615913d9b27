-- Each record with the values, and whether it is kept, after the steps of the goods-fleet recipe.
WITH selected AS (
    SELECT step_no, unnest(step ->> '$.engineConfig.facets[0].selection[*].v.v') AS choice
    FROM recipe_steps
    WHERE recipe_name = 'goods_fleet'
), up_to_step_5 AS (
    SELECT r.*,
        coalesce(e1.to_value, category) AS category_1,
        coalesce(e3.to_value, body_type) AS body_type_3,
        category_1 || '/' || body_type_3 AS class_body_5
    FROM inspection_records r
    LEFT JOIN edit_targets e1 ON e1.step = 'goods_fleet1' AND e1.from_value = category
    LEFT JOIN edit_targets e3 ON e3.step = 'goods_fleet3' AND e3.from_value = body_type
)
SELECT r.*,
    coalesce(e6.to_value, class_body_5) AS class_body_6,
    coalesce(category_1 IN (SELECT choice FROM selected WHERE step_no = 2), false) AS passes_2,
    coalesce(kind <> '' AND kind NOT IN (SELECT choice FROM selected WHERE step_no = 4), false)
        AS passes_4
FROM up_to_step_5 r
LEFT JOIN edit_targets e6 ON e6.step = 'goods_fleet6' AND e6.from_value = class_body_5
