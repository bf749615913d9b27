WITH inspections AS (
    SELECT DISTINCT
        s.station_name, station_code, employee_id, vehicle_id, decision, inspected_on, kind
    FROM exported_rows
    JOIN (SELECT DISTINCT station_name, station_code FROM exported_rows) s USING (station_code)
    WHERE employee_id IS NOT NULL
), vehicles AS (
    SELECT vehicle_id, make, model
    FROM exported_rows
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY file_name, line_no) = 1
), visits AS (
    SELECT station_code, employee_id, vehicle_id, inspected_on,
        flatten(list(string_split(defects, ';'))) AS pieces
    FROM exported_rows
    WHERE defects IS NOT NULL
    GROUP BY ALL
)
SELECT inspections.*, make, model,
    list_sort(list_distinct([
        regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        FOR piece IN coalesce(pieces, [])
    ])) AS defect_codes
FROM inspections
LEFT JOIN vehicles USING (vehicle_id)
LEFT JOIN visits USING (station_code, employee_id, vehicle_id, inspected_on)
