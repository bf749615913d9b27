SELECT make_model, count(*) AS n, count(DISTINCT vehicle_id) AS n_vehicles,
    count(*) FILTER (decision <> 'KORRAS') / count(decision) AS fail_rate,
    row_number() OVER (ORDER BY fail_rate DESC, make_model) AS rank_no
FROM cleaned_records
WHERE make_model IS NOT NULL
GROUP BY make_model
HAVING count(*) > 100 AND count(decision) > 0
