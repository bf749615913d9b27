WITH stations AS (
    SELECT station_id, min(station_id) OVER (PARTITION BY station_name, station_code) AS kept
    FROM stored_stations
), codes AS (
    SELECT defect_id, min(defect_id) OVER (PARTITION BY defect_code) AS kept FROM stored_defects
), posts AS (
    SELECT station_employee_id,
        min(station_employee_id) OVER (PARTITION BY employee_id, coalesce(s.kept, station_id))
            AS kept
    FROM stored_station_employees
    LEFT JOIN stations s USING (station_id)
), inspections AS (
    SELECT inspection_id, coalesce(p.kept, station_employee_id) AS post,
        min(inspection_id) OVER (PARTITION BY post, vehicle_id, decision, inspected_on, kind)
            AS kept
    FROM stored_inspections
    LEFT JOIN posts p USING (station_employee_id)
)
SELECT i.kept AS inspection_id, post AS station_employee_id,
    count(DISTINCT i.inspection_id) AS n_merged,
    list_sort(list_distinct(list(coalesce(c.kept, defect_id)))) AS defect_ids
FROM inspections i
LEFT JOIN stored_inspection_defects USING (inspection_id)
LEFT JOIN codes c USING (defect_id)
GROUP BY i.kept, post
