"""Corpus table schemas and helpers for joining findings back to documents by document key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from lanebook.functions.text import named
from lanebook.llm.sieve import prefilter_by_bitmap
from lanebook.operators.joins import fits_broadcast

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def doc_key() -> Column:
    """Return the document join key: a struct ``doc`` of the id and a hash of the text.

    Ids may be duplicated or null. Including the hash lets such rows still join to their own
    results, while exact duplicates all get the same result. Keys sort by id, with null ids
    first.
    """
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("digest")).alias(
        "doc"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no lower-cased column name of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def columns_with_replacements(df: DataFrame, **replacements: Column) -> list[Column]:
    """Return the columns of ``df`` in order, substituting the given expressions by name."""
    return [replacements.get(name, named(name)).alias(name) for name in df.columns]


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str = "inner", key: Column | None = None
) -> tuple[DataFrame, Column]:
    """Join documents to materialised findings whose ``doc`` column holds the join key.

    Returns the joined rows and a struct column of their findings. It is the only column added, so
    names cannot collide. Findings measured as small are broadcast to avoid shuffling the text.
    Otherwise, inner and semi joins filter out most unmatched documents before the shuffle.
    """
    key = doc_key() if key is None else key
    if fits_broadcast(findings):
        findings = broadcast(findings)
    elif how in ("inner", "left_semi"):
        docs = prefilter_by_bitmap(docs, key, findings, "doc")
    name = unique_column_name(docs, "found")
    findings_col = col(name)
    return (
        docs.join(
            findings.select(struct("*").alias(name)), key == findings_col["doc"], how
        ),
        findings_col,
    )
