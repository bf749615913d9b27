SELECT min(src_order) AS src_order, * EXCLUDE (src_order), count(*) AS n_copies
FROM inspection_records
GROUP BY ALL
