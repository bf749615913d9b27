SELECT station_code, count(*) AS n_raw,
    count(*) FILTER (reported) AS n_reported,
    count(DISTINCT [station_name]) FILTER (reported) AS n_names,
    count(*) FILTER (reported AND NOT keyed) AS n_unkeyed,
    n_reported - n_unkeyed
        - count(DISTINCT (employee_id, vehicle_id, decision, inspected_on, kind))
            FILTER (reported AND keyed) AS n_collapsed,
    (SELECT count(*) FROM keyed_inspections i WHERE i.station_code = r.station_code) AS n_facts,
    count(defects) FILTER (reported AND (NOT keyed OR vehicle_id IS NULL OR inspected_on IS NULL))
        AS n_lost_lists
FROM (
    SELECT *, model <> '' AND body_type <> '' AS reported,
        station_code IS NOT NULL AND employee_id IS NOT NULL AS keyed
    FROM inspection_records
) r
GROUP BY station_code
