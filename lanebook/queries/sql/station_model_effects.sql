WITH RECURSIVE cells AS (
    SELECT station_code, make, model, count(*) AS n, sum(failed) AS n_failed
    FROM judged_records
    GROUP BY ALL
), fits AS (
    SELECT *, 0 AS iteration, 1::DOUBLE AS strictness FROM cells
    UNION ALL
    SELECT station_code, make, model, n, n_failed, iteration + 1,
        coalesce(sum(n_failed) OVER station / nullif(sum(n * risk) OVER station, 0), 0)
    FROM (
        SELECT *,
            coalesce(sum(n_failed) OVER kin / nullif(sum(n * strictness) OVER kin, 0), 0) AS risk
        FROM fits
        WHERE iteration < 10
        WINDOW kin AS (PARTITION BY make, model)
    )
    WINDOW station AS (PARTITION BY station_code)
)
SELECT station_code, sum(n)::BIGINT AS n, sum(n_failed)::BIGINT AS n_failed,
    max(strictness) AS strictness
FROM fits
WHERE iteration = 10
GROUP BY station_code
