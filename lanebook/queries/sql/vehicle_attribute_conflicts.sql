WITH histories AS (
    SELECT vehicle_id, column_name, list(cell ORDER BY src_order) AS cells
    FROM (SELECT * REPLACE (first_reg_year::VARCHAR AS first_reg_year) FROM inspection_records)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (make, model, first_reg_year, category, body_type)
    )
    WHERE vehicle_id IS NOT NULL
    GROUP BY vehicle_id, column_name
)
SELECT vehicle_id, column_name,
    len(list_distinct(cells)) + (list_count(cells) < len(cells))::INT AS n_values,
    cells[1] AS first_text, cells[-1] AS last_text,
    len([1 FOR cell IN cells IF cell IS DISTINCT FROM cells[1]]) AS n_overruled
FROM histories
WHERE n_values > 1
