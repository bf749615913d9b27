WITH ranked AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY fail_rate DESC, station_code) AS place, *
    FROM supported_stations
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY fail_rate, station_code), *
    FROM supported_stations
)
SELECT DISTINCT side, place::INT AS place, upper(side[1]) || place AS label, s.station_code,
    station_name, s.category, fail_rate, n
FROM ranked s
JOIN usable_records r ON r.station_code IS NOT DISTINCT FROM s.station_code
WHERE place <= 5
