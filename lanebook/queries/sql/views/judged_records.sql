SELECT *, (decision <> 'KORRAS')::INT AS failed
FROM inspection_records
WHERE station_code IS NOT NULL AND decision IS NOT NULL
