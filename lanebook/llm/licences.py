"""Licence detection by canonical text digest, using only DataFrame functions.

Text is normalised for case, punctuation, whitespace, list markers, copyright lines and equivalent
spellings, loosely following the SPDX matching guidelines. The SHA-256 digest of the normalised
text is the join key against known licences. Changing a single word changes the digest, so a
modified licence never matches the original.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    inline,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from lanebook.llm.corpus import doc_key
from lanebook.operators.joins import broadcast_if_small, lookup_join
from lanebook.runtime.scratch import materialise

# Maps word prefixes to their canonical equivalents in licence text.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "unlicenc": "unlicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START_PATTERN = r"(?m)^[^\p{L}\p{N}\n©(]*+"
# Require a year, placeholder or copyright symbol to avoid matching prose about copyright.
_COPYRIGHT_LINE_PATTERN = (
    r"(?:(?:portions )?copyright:?[ \t]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)[ \t]*+\d{4}).*+"
    r"(?:\r?\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$)?"
)
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]+"


def compute_canonical_digests(texts: DataFrame, key: Column | str) -> DataFrame:
    """Normalise ``text`` and compute digests of the full text, each paragraph and each line.

    Returns ``key``, ``scope`` (``text``, ``paragraph`` or ``line``), ``position`` (0-based) and
    ``digest``. Every input row yields one row with scope ``text``, whose digest is null if no
    alphanumeric characters remain. Paragraphs and lines that are empty or span the full text are
    omitted.
    """
    text = col("text")
    lowercased = replace(lower(coalesce(text, lit(""))), lit("&"), lit(" and "))
    stripped = regexp_replace(
        lowercased,
        f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    normalised_spelling = reduce(
        lambda acc, pair: regexp_replace(acc, rf"(?<!\w){pair[0]}", pair[1]),
        EQUIVALENT_SPELLINGS.items(),
        text,
    )
    has_variant = concat(lit(" "), text).rlike(
        rf"\W(?:{'|'.join(EQUIVALENT_SPELLINGS)})"
    )
    canonical = regexp_replace(
        when(has_variant, normalised_spelling).otherwise(text),
        _NON_ALPHANUMERIC_PATTERN,
        "",
    )
    # Use one projection per step so each is evaluated once, even if the next references it repeatedly.
    normalised = texts.select(key, stripped.alias("text")).withColumn("text", canonical)

    segments_by_scope = create_map(
        *(lit("text"), array(text)),
        *(lit("paragraph"), when(text.contains("\n\n"), split(text, "\n{2,}"))),
        *(lit("line"), split(text, "\n")),
    )
    key_col = normalised.columns[0]
    total_bytes = octet_length(btrim(text, lit("\n"))).alias("whole_bytes")
    scoped = normalised.select(
        key_col, total_bytes, explode(segments_by_scope).alias("scope", "of")
    )
    segments = scoped.select(
        key_col, "whole_bytes", "scope", posexplode("of").alias("position", "part")
    )

    scope = col("scope")
    segment = btrim("part", lit("\n"))
    is_proper_substring = octet_length(segment).between(1, col("whole_bytes") - 1)
    should_emit = (scope == "text") | (
        is_proper_substring & ((scope == "line") | segment.contains("\n"))
    )
    digest = when(segment != "", sha2(replace(segment, lit("\n")), 256))
    return segments.filter(should_emit).select(
        key_col, scope, "position", digest.alias("digest")
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document's full text, paragraphs and lines against known licences.

    ``catalogue`` has one row per variant: ``licence``, ``category`` and ``text``. A row may supply
    a canonical digest in an optional ``digest`` column instead of its text. Returns one row per
    input row with ``doc_id``, the full-text ``digest``, and sorted ``matches``. Each match has
    ``licence``, ``category``, ``scope`` and ``position`` (see ``compute_canonical_digests``).

    Null or empty text yields a null digest and no matches. A variant listed under two licences
    matches both. Duplicate rows get the same result, even if their id is null.
    """
    digest_lookup = materialise(_build_digest_lookup(catalogue))
    segment_digests = compute_canonical_digests(docs, doc_key())
    joined = lookup_join(
        segment_digests, digest_lookup, ["digest"], "left", salt_by=["doc", "position"]
    )
    is_full_text = col("scope") == "text"
    scanned = materialise(joined.filter(is_full_text | col("entries").isNotNull()))

    match = struct("licence", "category", "scope", "position")
    matches = scanned.select("doc", "scope", "position", inline("entries"))
    matches_by_doc = matches.groupBy("doc").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    results = scanned.filter(is_full_text).join(
        broadcast_if_small(materialise(matches_by_doc)), "doc", "left"
    )
    return results.select(
        col("doc.id").alias("doc_id"),
        "digest",
        coalesce("matches", array()).alias("matches"),
    )


def _build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    """Group the catalogue by ``digest``, collecting the matching licences into ``entries``."""
    entry = struct("licence", "category").alias("entry")
    full_text_digests = compute_canonical_digests(catalogue, entry).filter(
        col("scope") == "text"
    )
    digests = full_text_digests.select("entry", "digest")
    if "digest" in catalogue.columns:
        digests = digests.union(catalogue.select(entry, "digest"))
    return digests.dropna().groupBy("digest").agg(collect_set("entry").alias("entries"))
