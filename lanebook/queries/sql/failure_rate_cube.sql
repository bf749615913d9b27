SELECT grouping(station_code, category, year_month)::INT AS rolled_up,
    station_code, category, year_month, count(*) AS n, count(decision) AS n_judged,
    count(*) FILTER (decision <> 'KORRAS') AS n_failed, n_failed / nullif(n_judged, 0) AS fail_rate
FROM dated_records
GROUP BY CUBE (station_code, category, year_month)
HAVING count(*) > 0
