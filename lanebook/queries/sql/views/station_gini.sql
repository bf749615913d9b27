-- The Gini coefficient by its definition over all pairs.
SELECT sum(abs(a.n - b.n)) / (2 * max(a.n_stations) * max(a.n_all)) AS gini
FROM station_curve a
JOIN station_curve b ON true
