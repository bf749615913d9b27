WITH exported AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(employee_id, '^-?[0-9]+$') AS BIGINT) AS employee_id,
        try_cast(regexp_extract(vehicle_id, '^-?[0-9]+$') AS BIGINT) AS vehicle_id
    )
    FROM (SELECT nullif(COLUMNS('(.*)'), 'NA') AS '\1' FROM cleaned_raw_rows)
), stations AS (
    SELECT DISTINCT station_name, station_code FROM exported
), inspections AS (
    SELECT DISTINCT
        s.station_name, station_code, employee_id, vehicle_id, decision, inspected_on, kind
    FROM exported
    JOIN stations s USING (station_code)
    WHERE employee_id IS NOT NULL
), codes AS (
    SELECT DISTINCT station_code, employee_id, vehicle_id, inspected_on,
        regexp_replace(
            unnest(string_split(defects, ';')), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ) AS defect_code
    FROM exported
), station_sizes AS (
    SELECT count(*) AS n FROM exported GROUP BY station_code
)
SELECT 'raw' AS output_name, count(*) AS n_rows FROM raw_rows
UNION ALL SELECT 'cleaned', count(*) FROM exported
UNION ALL SELECT 'vehicles', count(DISTINCT vehicle_id) FROM exported
UNION ALL SELECT 'employees', count(DISTINCT employee_id) FROM exported
UNION ALL SELECT 'stations', count(*) FROM stations
UNION ALL SELECT 'inspections', count(*) FROM inspections
UNION ALL SELECT 'station_employees', count(DISTINCT (station_name, station_code, employee_id))
    FROM inspections
UNION ALL SELECT 'defects', count(DISTINCT defect_code) FROM codes
UNION ALL SELECT 'inspection_defects', count(*)
    FROM inspections JOIN codes USING (station_code, employee_id, vehicle_id, inspected_on)
UNION ALL SELECT 'station_volume', count(*) FROM station_sizes
UNION ALL SELECT 'station_rates', count(*) FROM station_sizes WHERE n > 1000
UNION ALL SELECT 'category_rates', count(*)
    FROM (SELECT category FROM exported GROUP BY category HAVING count(*) > 1000)
