SELECT station_code, count(*) AS n, sum(failed)::BIGINT AS n_failed, sum(stratum_rate) AS expected,
    n_failed / nullif(expected, 0) AS strictness
FROM (
    SELECT *, avg(failed) OVER (PARTITION BY category, first_reg_year) AS stratum_rate
    FROM judged_records
)
GROUP BY station_code
