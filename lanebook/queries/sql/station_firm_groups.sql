WITH RECURSIVE stations AS (
    SELECT station_code, count(*) AS n FROM inspection_records
    WHERE station_code IS NOT NULL GROUP BY station_code
), posts AS (
    SELECT DISTINCT station_code, employee_id FROM inspection_records
), reach AS (
    SELECT station_code, station_code AS partner FROM stations
    UNION
    SELECT r.station_code, there.station_code
    FROM reach r
    JOIN posts here ON here.station_code = r.partner
    JOIN posts there USING (employee_id)
)
SELECT r.station_code, min(partner) AS firm, count(*) AS n_stations, sum(n)::BIGINT AS firm_n,
    sum(n) / (SELECT sum(n) FROM stations) AS firm_share
FROM reach r
JOIN stations s ON s.station_code = r.partner
GROUP BY r.station_code
