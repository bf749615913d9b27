SELECT station_code, category, count(*) AS n_category,
    (sum(count(*)) OVER (PARTITION BY station_code))::BIGINT AS n
FROM usable_records
GROUP BY station_code, category
QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY n_category DESC, category) = 1
