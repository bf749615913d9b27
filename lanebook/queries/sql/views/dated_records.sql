-- All records, with their day and month where the date is valid.
SELECT *, CASE WHEN inspection_day IS NOT NULL THEN left(inspected_on, 7) END AS year_month
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(inspected_on, '\d{4}-\d{2}-\d{2}') AND inspected_on >= '0001'
            THEN try_cast(inspected_on AS DATE) END AS inspection_day
    FROM inspection_records
)
