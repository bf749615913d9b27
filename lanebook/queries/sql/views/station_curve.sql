SELECT station_code, n,
    row_number() OVER ranking AS rank_no,
    (sum(n) OVER ranking)::BIGINT AS cum_n,
    (sum(n) OVER ())::BIGINT AS n_all,
    count(*) OVER () AS n_stations
FROM (SELECT station_code, count(*) AS n FROM usable_records GROUP BY ALL)
WINDOW ranking AS (ORDER BY n DESC, station_code NULLS LAST)
