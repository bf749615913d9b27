"""Reference implementations of the text queries in DuckDB SQL, used by tests to verify results."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
words AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM split WHERE NOT is_item),
stretches AS (
    SELECT doc_id, position, word, list(word) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS stretch
    FROM words),
windows AS (
    SELECT id AS item_id, words[first:first + 9] AS phrase
    FROM split, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS starts(first)
    WHERE is_item AND len(words) > 0),
occurrences AS (
    SELECT doc_id, item_id, position, size
    FROM (SELECT doc_id, position, size, stretch[1:size] AS phrase
          FROM stretches, (SELECT DISTINCT len(phrase) AS size FROM windows)
          WHERE len(stretch) >= size)
    JOIN windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT covered) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM occurrences, unnest(range(position, position + size)) AS places(covered)
    GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
"""

TEXT_MEASURES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split),
windows AS (
    SELECT doc_id, position,
        word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY position)),
repeated AS (
    SELECT doc_id, position FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT position + step) AS n
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
