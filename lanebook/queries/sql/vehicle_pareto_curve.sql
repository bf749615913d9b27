SELECT vehicle_id, n, row_number() OVER ranking AS rank_no, (sum(n) OVER ranking)::BIGINT AS cum_n,
    cum_n / sum(n) OVER () AS cum_share, rank_no / count(*) OVER () AS point_share
FROM (SELECT vehicle_id, count(*) AS n FROM inspection_records GROUP BY vehicle_id)
WHERE vehicle_id IS NOT NULL
WINDOW ranking AS (ORDER BY n DESC, vehicle_id)
