SELECT count(fail_rate) AS n_stations, avg(fail_rate) AS mean_rate, median(fail_rate) AS median_rate
FROM supported_stations
