WITH typical AS (
    SELECT unnest(['mean', 'median']) AS mark, unnest(['Keskmine', 'Mediaan']) AS caption,
        unnest([avg(fail_rate), median(fail_rate)]) AS rate
    FROM supported_stations
), ranked AS (
    SELECT 'T' AS side, row_number() OVER (ORDER BY fail_rate DESC, station_code) AS place, *
    FROM supported_stations
    UNION ALL
    SELECT 'B', row_number() OVER (ORDER BY fail_rate, station_code), *
    FROM supported_stations
)
SELECT 'histogram' AS chart, mark, rate AS x, NULL::DOUBLE AS y,
    printf('%s: %.1f%%', caption, round_even(1000 * rate, 0) / 10) AS label
FROM typical WHERE rate IS NOT NULL
UNION ALL SELECT 'scatter', mark, NULL, rate, NULL FROM typical WHERE mark = 'mean' AND rate >= 0
UNION ALL SELECT 'scatter', side || place, n, fail_rate, side || place FROM ranked WHERE place <= 5
UNION ALL SELECT 'pareto', 'stations', 0.2, NULL, NULL
UNION ALL SELECT 'pareto', 'inspections', NULL, 0.8, NULL
UNION ALL
SELECT 'pareto', 'cutoff', rank_no / n_stations, cum_n / n_all,
    round_even(100 * cum_n / n_all, 0)::INT || '%'
FROM station_curve WHERE rank_no = n_stations // 5
