-- The stored inspections that have a vehicle and a valid date.
SELECT *, try_cast(inspected_on AS DATE) AS inspection_day
FROM stored_inspections
WHERE regexp_full_match(inspected_on, '\d{4}-\d{2}-\d{2}') AND inspected_on >= '0001'
    AND inspection_day IS NOT NULL AND vehicle_id IS NOT NULL
