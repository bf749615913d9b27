SELECT table_name, count(id) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM model_tables
LEFT JOIN (
    SELECT table_name,
        CASE WHEN table_name IN ('vehicles', 'employees') THEN identity::BIGINT
            ELSE row_number() OVER (PARTITION BY table_name) END AS id
    FROM normalised_values
) USING (table_name)
GROUP BY table_name
