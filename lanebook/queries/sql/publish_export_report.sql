WITH stations AS (
    SELECT station_code, count(*) AS n, avg((decision <> 'KORRAS')::INT) AS fail_rate,
        5 * row_number() OVER (ORDER BY count(*) DESC) <= count(*) OVER () AS busiest
    FROM exported_rows
    GROUP BY station_code
), categories AS (
    SELECT category, count(*) AS n, avg((decision <> 'KORRAS')::INT) AS fail_rate
    FROM exported_rows
    GROUP BY category
)
SELECT
    (SELECT count(*) FROM exported_rows) AS n_records,
    (SELECT count(*) FROM stations) AS n_stations,
    (SELECT sum(n) FILTER (busiest) / sum(n) FROM stations) AS busiest_fifth_share,
    (SELECT sum(abs(a.n - b.n)) / (2 * sum(a.n)) FROM stations a JOIN stations b ON true) AS gini,
    avg(fail_rate) AS mean_rate,
    median(fail_rate) AS median_rate,
    first(station_code ORDER BY fail_rate DESC, station_code) AS strictest_station,
    first(station_code ORDER BY fail_rate, station_code) AS most_lenient_station,
    (
        SELECT first(category ORDER BY fail_rate DESC, category)
        FROM categories WHERE n > 1000 AND fail_rate IS NOT NULL
    ) AS worst_category
FROM stations
WHERE n > 1000 AND fail_rate IS NOT NULL
