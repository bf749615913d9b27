-- Each make and model with its records and its two cluster keys.
SELECT column_name, spelling, n,
    array_to_string(list_sort(list_distinct(regexp_extract_all(folded, '[\pL\p{Nd}]+'))), ' ')
        AS token_key,
    array_to_string(
        list_sort(list_distinct([substr(compact, i, 2) FOR i IN range(1, length(compact))])), ''
    ) AS bigram_key
FROM (
    SELECT column_name, spelling, count(*) AS n,
        regexp_replace(strip_accents(lower(spelling)), '[^\pL\p{Nd}\pZ\t-\r\x85]', '', 'g')
            AS folded,
        regexp_replace(folded, '[^\pL\p{Nd}]', '', 'g') AS compact
    FROM (
        UNPIVOT (SELECT make, model FROM inspection_records)
        ON make, model INTO NAME column_name VALUE spelling
    )
    GROUP BY column_name, spelling
)
