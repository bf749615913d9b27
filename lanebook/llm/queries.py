"""Predefined queries over the text tables in a data directory, each taking (spark, data_dir).

Each query applies one operator with its standard settings to a full table and returns one row per
input row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from lanebook.llm import compression, languages, likelihood_ratio, mixing
from lanebook.llm.corpus import read_table
from lanebook.llm.decontamination import find_contamination
from lanebook.llm.licence_catalogue import build_standard_catalogue
from lanebook.llm.licences import scan_licences
from lanebook.llm.line_runs import deduplicate_lines
from lanebook.llm.near_duplicates import find_duplicate_clusters
from lanebook.llm.secrets import PATTERN_KINDS, scan_secrets
from lanebook.llm.sieve import sparse_join
from lanebook.llm.site_templates import extract_main_text

SOURCE_WEIGHTS = (1, 2, 3)
MIN_GOOD_SCORE = 0.3


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text metrics and whether it resembles those labelled high quality."""
    docs = read_table(spark, data_dir, "documents")
    high_quality_ids = (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
    reference_docs = _join_labels(docs, high_quality_ids)
    return likelihood_ratio.evaluate_documents(
        docs, likelihood_ratio.fit_log_ratios(reference_docs, docs)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of five folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    train_labels = labels.select("doc_id", col("quality").alias("label"))
    classifier = compression.fit_classifier(_join_labels(docs, train_labels))
    return compression.score_documents(docs, classifier).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
        "advantage",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    model = languages.fit_language_model(docs.filter(~is_held_out))
    predictions = languages.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in each document.

    Licences and their categories are returned as comma-separated strings.
    """
    scanned = scan_licences(
        read_table(spark, data_dir, "documents"), build_standard_catalogue(spark)
    )

    def concat_distinct(field: str) -> Column:
        return array_join(sort_array(array_distinct(f"matches.{field}")), ",")

    return scanned.select(
        "doc_id",
        concat_distinct("licence").alias("licences"),
        concat_distinct("category").alias("categories"),
        size("matches").cast("long").alias("n_matches"),
        array_contains("matches.scope", "text").alias("is_licence_text"),
        col("digest").alias("canonical_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, labelling each cluster with its smallest document id."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents")).drop("doc")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, items).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document, with source weights 1, 2, 3, 1, 2, ..."""
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as kind:start:end, with counts and a digest of pattern matches."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_findings(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "template_chars", "furniture_chars"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and list them as first-last."""
    ranges = transform("runs", lambda run: concat_ws("-", run["first"], run["last"]))
    return deduplicate_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        size("runs").cast("long").alias("n_runs"),
        array_join(ranges, ",").alias("deleted_lines"),
    )


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return sparse_join(docs, labels, ["doc_id"], salt_by="text")


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, or -1 (no fold) if the id is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))
