SELECT station_code, count(*) AS n, count(decision) AS n_judged,
    count(*) FILTER (decision <> 'KORRAS') AS n_failed,
    n_failed / nullif(n_judged, 0) AS fail_rate, n > 1000 AS supported
FROM usable_records
GROUP BY station_code
