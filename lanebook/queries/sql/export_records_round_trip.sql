SELECT * REPLACE (
    nullif(station_name, '') AS station_name,
    nullif(station_code, '') AS station_code,
    nullif(inspected_on, '') AS inspected_on,
    nullif(kind, '') AS kind,
    nullif(decision, '') AS decision,
    nullif(defects, '') AS defects,
    nullif(make, '') AS make,
    nullif(model, '') AS model,
    nullif(category, '') AS category,
    nullif(body_type, '') AS body_type
)
FROM inspection_records
