SELECT make, model, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM inspection_records
WHERE make <> '' AND model <> ''
GROUP BY make, model
QUALIFY 200 * n_estimate >= n_total
