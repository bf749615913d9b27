SELECT category, count(*) AS n, count(decision) AS n_judged,
    count(*) FILTER (decision <> 'KORRAS') AS n_failed,
    n_failed / nullif(n_judged, 0) AS fail_rate
FROM usable_records
GROUP BY category
HAVING count(*) > 1000
