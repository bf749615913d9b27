SELECT
    (SELECT count(*) FROM usable_records) AS n_records,
    (SELECT count(*) FROM station_curve) AS n_stations,
    (SELECT cum_n / n_all FROM station_curve c WHERE rank_no = c.n_stations // 5)
        AS busiest_fifth_share,
    (SELECT gini FROM station_gini) AS gini,
    avg(fail_rate) AS mean_rate,
    median(fail_rate) AS median_rate,
    first(station_code ORDER BY fail_rate DESC, station_code) AS strictest_station,
    first(station_code ORDER BY fail_rate, station_code) AS most_lenient_station,
    (
        SELECT first(category ORDER BY fail_rate DESC, category)
        FROM supported_categories WHERE fail_rate IS NOT NULL
    ) AS worst_category
FROM supported_stations
WHERE fail_rate IS NOT NULL
