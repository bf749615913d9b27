SELECT column_name, spelling, n, token_key AS cluster_key,
    first_value(spelling) OVER (PARTITION BY column_name, token_key ORDER BY n DESC, spelling)
        AS proposal
FROM folded_spellings
WHERE token_key <> ''
QUALIFY count(*) OVER (PARTITION BY column_name, token_key) > 1
