"""Benchmark contamination detection by a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of shingles, tagged with their offsets. A document span
that contains ``need`` of a window's ``n`` shingles must include at least one of the
``n - need + 1`` rarest, so only that prefix is joined (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). A matching prefix shingle determines the window's
position, which rules out matches too close to either end of the document. The remaining candidates
are verified word by word, so hash collisions cannot cause false positives.
"""

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from lanebook.llm.corpus import join_findings, doc_key
from lanebook.llm.sieve import probe_bitmap
from lanebook.operators.joins import broadcast_if_small, lookup_join
from lanebook.runtime.scratch import materialise

_SEPARATORS = "".join(char for char in map(chr, range(0x80)) if not char.isalnum())


def split_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lower-casing A-Z."""
    normalised = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalised, " "), "")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    containment: float = 1.0,
) -> DataFrame:
    """Find where windows of ``benchmark`` (``item_id``, ``text``) occur in each row of ``docs``.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. It
    matches any equally long span with at least the fraction ``containment`` of its shingles at the
    same offsets; 1 requires an exact match. Returns ``doc_id``, ``n_words``, ``n_hit`` (matched
    word count), ``spans`` (those words as disjoint, zero-based, end-exclusive ranges), the sorted
    ``item_ids`` and the document key ``doc``.

    Null and empty texts have no words, in either input. An item with a null id produces hits but is
    not listed, and duplicate items count once. Duplicate documents each get the same result, even
    with a null id. An empty benchmark produces no hits.
    """
    windows = materialise(_build_item_windows(benchmark, window_words))
    shingle_sets = _build_shingle_sets(
        windows, shingle_words, Fraction(containment).limit_denominator(1000)
    )
    shingles = materialise(_explode_window_shingles(shingle_sets))
    corpus_shingles = materialise(_scan_corpus_shingles(docs, shingles))

    postings = corpus_shingles.filter(col("shingle").isNotNull())
    matches = lookup_join(
        postings, materialise(_select_prefix_shingles(shingles, postings)), ["shingle"]
    )
    start = col("position") - col("offset")
    in_bounds = matches.filter(
        (start >= 0) & (start + size("window") <= col("n_words"))
    )
    candidates = materialise(
        in_bounds.select("doc", start.alias("start"), "window", "width", "need")
    )
    occurrences = materialise(_verify_candidates(candidates, docs, window_words))

    item_matches = lookup_join(
        occurrences.select("doc", "window").distinct(), windows, ["window"]
    )
    doc_items = item_matches.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    findings = materialise(_merge_hit_spans(occurrences).join(doc_items, "doc"))
    doc_lengths = corpus_shingles.filter(col("shingle").isNull())
    return doc_lengths.join(broadcast_if_small(findings), "doc", "left").select(
        col("doc.id").alias("doc_id"),
        col("n_words").cast("long"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
        "doc",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a hit, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, **settings).filter(
        col("n_hit") > 0
    )
    return join_findings(docs, materialise(contaminated.select("doc")), "left_anti")[0]


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", split_words(col("text")).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    exploded = items.filter(size("words") > 0).withColumn("start", explode(starts))
    window = F.slice("words", col("start"), window_words)
    return exploded.select(window.alias("window"), "item_id").distinct()


def _build_shingle_sets(
    windows: DataFrame, shingle_words: int, containment: Fraction
) -> DataFrame:
    """Return each distinct window with its shingle width, shingle count and required matches."""
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    width = least(size("window"), lit(shingle_words))
    n_shingles = size("window") - width + 1
    min_matches = ceil(n_shingles * containment.numerator / containment.denominator)
    distinct_windows = windows.select("window").distinct()
    return distinct_windows.withColumns(
        {"width": width, "n_shingles": n_shingles, "need": min_matches}
    )


def _explode_window_shingles(shingle_sets: DataFrame) -> DataFrame:
    exploded = shingle_sets.withColumn(
        "offset", explode(sequence(lit(0), col("n_shingles") - 1))
    )
    shingle = xxhash64(F.slice("window", col("offset") + 1, col("width")))
    return exploded.withColumn("shingle", shingle)


def _scan_corpus_shingles(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Scan the corpus once, returning (``doc``, ``n_words``, ``position``, ``shingle``).

    A size-bounded broadcast bitmap keeps every benchmark shingle with few false positives, so the
    corpus is never shuffled. Each input row also emits exactly one row with a null shingle, which
    records its word count.
    """
    widths = sorted(width for (width,) in shingles.select("width").distinct().collect())
    tokenised = docs.select(doc_key(), split_words(col("text")).alias("words"))
    position = col("position")
    n_words = size("words")
    exploded = tokenised.withColumn("position", explode(sequence(lit(-1), n_words - 1)))
    # Hashing the words as separate arguments equals hashing their array, and avoids a slice.
    hashes = [
        xxhash64(*(get("words", position + i) for i in range(width)))
        for width in widths
    ]
    hashed = exploded.select(
        "doc",
        n_words.alias("n_words"),
        position,
        posexplode(array(*hashes or [xxhash64(position)])).alias("width_no", "shingle"),
    )
    shingle = col("shingle")
    is_length_row = (position == -1) & (col("width_no") == 0)
    probed, in_bitmap = probe_bitmap(hashed, shingle, shingles.select("shingle"))
    return probed.filter(is_length_row | ((position >= 0) & in_bitmap)).select(
        "doc", "n_words", position, when(position >= 0, shingle).alias("shingle")
    )


def _select_prefix_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's rarest shingles in the corpus, enough that any match includes one."""
    frequencies = postings.groupBy("shingle").agg(count("*").alias("frequency"))
    with_frequency = shingles.join(frequencies, "shingle", "left")
    by_rarity = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    ranked = with_frequency.withColumn("rarity", row_number().over(by_rarity))
    in_prefix = col("rarity") <= col("n_shingles") - col("need") + 1
    return ranked.filter(in_prefix & col("frequency").isNotNull()).select(
        "shingle", "offset", "window", "width", "need"
    )


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, window_words: int
) -> DataFrame:
    """Keep candidates whose words match the window. Only candidate documents are re-tokenised."""
    doc_starts = materialise(
        candidates.groupBy("doc").agg(collect_set("start").alias("starts"))
    )
    candidate_docs, findings_col = join_findings(
        docs.select("doc_id", "text"), doc_starts
    )
    tokenised = candidate_docs.select(
        findings_col["doc"], findings_col["starts"], split_words(col("text"))
    )
    exploded = tokenised.toDF("doc", "starts", "words").withColumn(
        "start", explode_outer("starts")
    )
    span_words = F.slice("words", col("start") + 1, window_words).alias("stretch")
    doc_spans = exploded.select("doc", "start", span_words).distinct()

    width = col("width")
    matching_positions = F.filter(
        sequence(lit(1), size("window") - width + 1),
        lambda pos: F.slice("window", pos, width) == F.slice("stretch", pos, width),
    )
    joined = candidates.join(doc_spans, ["doc", "start"])
    return joined.filter(size(matching_positions) >= col("need")).select(
        "doc", "start", "window"
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's occurrences into disjoint ranges and count the words they cover."""
    start, end = col("start"), col("end")
    ranges = occurrences.select("doc", start, (start + size("window")).alias("end"))
    by_position = Window.partitionBy("doc").orderBy(start, end)
    prev_max_end = F.max(end).over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = ranges.withColumn(
        "opens", when(coalesce(prev_max_end, lit(-1)) < start, start)
    )
    grouped = marked.withColumn("start", F.max("opens").over(by_position))
    spans = grouped.groupBy("doc", "start").agg(F.max(end).alias("end"))
    return spans.groupBy("doc").agg(
        F.sum(end - start).alias("n_hit"),
        sort_array(collect_list(struct(start, end))).alias("spans"),
    )
