SELECT station_code, n, rank_no, n / n_all AS share, cum_n / n_all AS cum_share,
    rank_no / n_stations AS point_share
FROM station_curve
