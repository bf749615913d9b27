SELECT r.station_code, avg((decision <> 'KORRAS')::INT) AS fail_rate, count(*) AS n, m.category
FROM usable_records r
JOIN main_categories m ON m.station_code IS NOT DISTINCT FROM r.station_code
GROUP BY r.station_code, m.category
HAVING count(*) > 1000
