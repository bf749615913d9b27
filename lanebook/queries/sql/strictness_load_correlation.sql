SELECT count(*) AS n_stations,
    nullif(corr(n, fail_rate), 'NaN') AS pearson,
    nullif(corr(load_rank, rate_rank), 'NaN') AS spearman
FROM (
    SELECT n, fail_rate,
        rank() OVER (ORDER BY n) + (count(*) OVER (PARTITION BY n) - 1) / 2 AS load_rank,
        rank() OVER (ORDER BY fail_rate) + (count(*) OVER (PARTITION BY fail_rate) - 1) / 2
            AS rate_rank
    FROM supported_stations
    WHERE fail_rate IS NOT NULL
)
