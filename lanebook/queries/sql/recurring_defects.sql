WITH later AS (
    SELECT vehicle_id, src_order
    FROM dated_records
    JOIN (SELECT vehicle_id, max(inspection_day) AS last_day FROM dated_inspections GROUP BY ALL)
        USING (vehicle_id)
    WHERE inspection_day > last_day
), old AS (
    SELECT DISTINCT vehicle_id, defect_code, true AS is_old
    FROM dated_inspections
    JOIN stored_inspection_defects USING (inspection_id)
    JOIN stored_defects USING (defect_id)
    SEMI JOIN later USING (vehicle_id)
), new AS (
    SELECT DISTINCT vehicle_id, defect_code, true AS is_new
    FROM defect_entries SEMI JOIN later USING (src_order)
), counted AS (
    SELECT defect_code, count(is_old) AS n_old, count(is_new) AS n_new,
        count(is_old = is_new) AS n_both
    FROM old FULL JOIN new USING (vehicle_id, defect_code)
    WHERE defect_code <> ''
    GROUP BY defect_code
)
SELECT *, n_both / nullif(n_old, 0) AS recurrence_rate,
    (n_new - n_both) / nullif((SELECT count(DISTINCT vehicle_id) FROM later) - n_old, 0)
        AS first_time_rate
FROM counted
