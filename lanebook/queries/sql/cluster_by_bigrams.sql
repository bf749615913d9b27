SELECT column_name, spelling, n, bigram_key AS cluster_key,
    first_value(spelling) OVER (PARTITION BY column_name, bigram_key ORDER BY n DESC, spelling)
        AS proposal
FROM folded_spellings
WHERE bigram_key <> ''
QUALIFY count(*) OVER (PARTITION BY column_name, bigram_key) > 1
