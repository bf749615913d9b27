SELECT station_code, employee_id, n, n_failed / n AS fail_rate,
    (station_n - n)::BIGINT AS peer_n,
    (station_failed - n_failed) / nullif(peer_n, 0) AS peer_rate,
    CASE WHEN peer_n > 0 AND p NOT IN (0, 1)
        THEN (fail_rate - peer_rate) / sqrt(p * (1 - p) * (1 / n + 1 / peer_n)) END AS z,
    CASE WHEN z > 3 THEN 'strict' WHEN z < -3 THEN 'lenient' ELSE 'usual' END AS verdict
FROM (
    SELECT station_code, employee_id, count(*) AS n, sum(failed) AS n_failed,
        sum(n) OVER (PARTITION BY station_code) AS station_n,
        sum(n_failed) OVER (PARTITION BY station_code) AS station_failed,
        station_failed / station_n AS p
    FROM judged_records
    WHERE employee_id IS NOT NULL
    GROUP BY station_code, employee_id
)
