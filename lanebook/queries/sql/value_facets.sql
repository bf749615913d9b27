SELECT column_name, nullif(cell, '') AS facet_value, count(*) AS n,
    count(*) / (SELECT count(*) FROM inspection_records) AS share
FROM inspection_records
UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (station_code, kind, decision, make, model, category, body_type)
)
GROUP BY column_name, facet_value
