SELECT (SELECT count(*) FROM station_curve) AS n_stations, gini,
    station_code AS cutoff_station, rank_no AS cutoff_rank,
    rank_no / c.n_stations AS point_share, cum_n / n_all AS cum_share,
    round_even(100 * cum_n / n_all, 0)::INT || '%' AS label
FROM station_gini
LEFT JOIN station_curve c ON rank_no = c.n_stations // 5
