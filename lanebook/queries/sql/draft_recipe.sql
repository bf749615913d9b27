WITH by_tokens AS (
    SELECT *,
        first_value(spelling) OVER (PARTITION BY column_name, token_key ORDER BY n DESC, spelling)
            AS target,
        (sum(n) OVER (PARTITION BY column_name, token_key))::BIGINT AS n_merged
    FROM folded_spellings
    WHERE token_key <> ''
), by_bigrams AS (
    SELECT spelling, n_merged,
        first_value(spelling) OVER (PARTITION BY bigram_key ORDER BY n_merged DESC, spelling)
            AS second_target
    FROM by_tokens
    WHERE column_name = 'make' AND spelling = target AND bigram_key <> ''
)
SELECT 1 AS step_no, 'MARK' AS header_name, spelling AS from_value, target AS to_value,
    n AS n_changed
FROM by_tokens WHERE column_name = 'make' AND spelling <> target
UNION ALL
SELECT 2, 'MARK', spelling, second_target, n_merged FROM by_bigrams WHERE spelling <> second_target
UNION ALL
SELECT 3, 'MUDEL', spelling, target, n
FROM by_tokens WHERE column_name = 'model' AND spelling <> target
