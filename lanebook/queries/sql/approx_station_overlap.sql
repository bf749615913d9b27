WITH customers AS (
    SELECT station_code, vehicle_id, count(*) OVER (PARTITION BY station_code) AS n
    FROM inspection_records
    WHERE station_code IS NOT NULL AND vehicle_id IS NOT NULL
    GROUP BY station_code, vehicle_id
    QUALIFY n > 100
)
SELECT a.station_code AS station_a, b.station_code AS station_b,
    count(*) / (a.n + b.n - count(*)) AS overlap_estimate
FROM customers a
JOIN customers b USING (vehicle_id)
WHERE a.station_code < b.station_code
GROUP BY a.station_code, b.station_code, a.n, b.n
HAVING overlap_estimate >= 0.02
