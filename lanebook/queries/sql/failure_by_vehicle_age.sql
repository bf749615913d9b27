SELECT category, CASE WHEN elapsed BETWEEN 0 AND 100 THEN elapsed::INT END AS age, count(*) AS n,
    avg((decision <> 'KORRAS')::INT) AS fail_rate
FROM (SELECT *, year(inspection_day) - first_reg_year AS elapsed FROM dated_records)
GROUP BY ALL
