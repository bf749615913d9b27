WITH segments AS (
    SELECT category, year_month, sum(n)::BIGINT AS n, count(*) AS n_stations,
        list(v.n ORDER BY v.n DESC) AS volumes,
        first(station_code ORDER BY v.n DESC, station_code) AS leader
    FROM (
        SELECT category, year_month, station_code, count(*) AS n FROM dated_records GROUP BY ALL
    ) v
    WHERE station_code IS NOT NULL AND year_month IS NOT NULL
    GROUP BY category, year_month
)
SELECT category, year_month, n, n_stations,
    list_sum([list_sum([abs(a - b) FOR b IN volumes]) FOR a IN volumes]) / (2 * n_stations * n)
        AS gini,
    list_sum(volumes[1:n_stations // 5]) / n AS busiest_fifth_share,
    leader
FROM segments
