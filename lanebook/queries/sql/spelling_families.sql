WITH RECURSIVE links AS (
    SELECT column_name, a.spelling, b.spelling AS relative, b.n
    FROM folded_spellings a JOIN folded_spellings b USING (column_name, token_key)
    WHERE token_key <> ''
    UNION ALL
    SELECT column_name, a.spelling, b.spelling, b.n
    FROM folded_spellings a JOIN folded_spellings b USING (column_name, bigram_key)
    WHERE bigram_key <> ''
), family AS (
    SELECT * FROM links
    UNION
    SELECT f.column_name, f.spelling, l.relative, l.n
    FROM family f JOIN links l ON l.column_name = f.column_name AND l.spelling = f.relative
)
SELECT column_name, spelling, s.n, first(relative ORDER BY f.n DESC, relative) AS canonical,
    count(*) AS family_size
FROM family f
JOIN folded_spellings s USING (column_name, spelling)
GROUP BY column_name, spelling, s.n
HAVING count(*) > 1
