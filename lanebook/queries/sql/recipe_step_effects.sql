-- Per recipe, one list entry per step: the rows that it leaves and the cells that it changes.
WITH effects AS (
    SELECT 'standard' AS recipe_name, count(*) AS n,
        [
            n, n, n, n, n, n,
            count(*) FILTER (model_5 <> ''),
            count(*) FILTER (model_5 <> '' AND body_type <> '')
        ] AS kept,
        [
            0, count(*) FILTER (make_2 <> make), count(*) FILTER (make_3 <> make_2), 0,
            count(*) FILTER (model_5 <> model), 0, 0, 0
        ] AS changed
    FROM standard_trace
    UNION ALL BY NAME
    SELECT 'catalogue' AS recipe_name, count(*) AS n, [n, n] AS kept,
        [count(*) FILTER (make_1 <> make), count(*) FILTER (model_2 <> model)] AS changed
    FROM catalogue_trace
    UNION ALL BY NAME
    SELECT 'goods_fleet' AS recipe_name, count(*) AS n,
        count(*) FILTER (passes_2) AS n_2,
        count(*) FILTER (passes_2 AND passes_4) AS n_4,
        [n, n_2, n_2, n_4, n_4, n_4, n_4, n_4] AS kept,
        [
            count(*) FILTER (category_1 <> category), 0,
            count(*) FILTER (passes_2 AND body_type_3 <> body_type), 0, 0,
            count(*) FILTER (passes_2 AND passes_4 AND class_body_6 <> class_body_5), 0, 0
        ] AS changed
    FROM fleet_trace
)
SELECT recipe_name, step_no, step ->> 'op' AS op,
    coalesce(
        step ->> 'newColumnName', step ->> 'columnName',
        step ->> '$.engineConfig.facets[0].columnName'
    ) AS header_name,
    ([n] || kept)[step_no] AS rows_in, kept[step_no] AS rows_out, changed[step_no] AS cells_changed
FROM recipe_steps
JOIN effects USING (recipe_name)
