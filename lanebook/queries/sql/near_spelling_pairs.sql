-- Texts of five or more characters that are one edit apart agree in their first or last two.
WITH models AS (
    SELECT model, count(*) AS n, unnest(['<' || left(model, 2), right(model, 2) || '>']) AS edge
    FROM inspection_records
    WHERE length(model) >= 5
    GROUP BY model
), candidates AS (
    SELECT DISTINCT a.model AS common, b.model AS rare, a.n AS n_common, b.n AS n_rare
    FROM models a
    JOIN models b USING (edge)
    WHERE abs(length(a.model) - length(b.model)) <= 1 AND (-a.n, a.model) < (-b.n, b.model)
), tails AS (
    SELECT *,
        list_position(
            [substr(common, i, 1) = substr(rare, i, 1) FOR i IN range(1, length(common) + 2)], false
        ) AS i
    FROM candidates
)
SELECT common, rare, n_common, n_rare
FROM tails
WHERE substr(common, i + 1) IN (substr(rare, i + 1), substr(rare, i))
    OR substr(common, i) = substr(rare, i + 1)
