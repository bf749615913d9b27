SELECT station_code, station_name, count(*) AS n,
    min(inspection_day) AS first_day, max(inspection_day) AS last_day,
    count(*) OVER (PARTITION BY station_code) AS n_names,
    first_value(station_name) OVER (PARTITION BY station_code ORDER BY n DESC, station_name)
        AS usual_name
FROM dated_records
WHERE station_code IS NOT NULL AND model <> '' AND body_type <> ''
GROUP BY station_code, station_name
QUALIFY n_names > 1
