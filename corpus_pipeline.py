"""Five-stage pipeline that turns raw documents into a training data mix.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. Each result is materialised as Parquet, so losing an executor
only reruns a task, never an earlier stage. Stages preserve all input columns, regardless of name,
and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lanebook.llm import languages, mixing
from lanebook.llm.corpus import columns_with_replacements, read_table
from lanebook.llm.decontamination import drop_contaminated
from lanebook.llm.line_runs import delete_repeated_runs
from lanebook.llm.near_duplicates import drop_near_duplicates
from lanebook.llm.queries import SOURCE_WEIGHTS
from lanebook.runtime.scratch import materialise, scratch_path, staging_area


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two languages.

    The model is trained on rows with a language label and applied to unlabelled rows as well.
    """
    return languages.drop_unidentified(docs, languages.fit_language_model(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty.

    Null and empty texts pass through unchanged. Duplicate rows are handled by the next stage.
    """
    return _refresh_char_count(delete_repeated_runs(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows and exact or near duplicates, keeping the smallest id in each cluster.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a whole shorter item.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights.

    Returns one row per sampled occurrence, with ``epoch`` and ``n_words``. Texts without words are
    excluded, and a null source is treated as a separate source.
    """
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return _refresh_char_count(mixing.apply_mix(docs, mix))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_text),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, cleaning up staging tables after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with staging_area(spark):
            docs = materialise(stage(spark, docs, sf_dir), output_path)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if ``docs`` has that column."""
    return docs.select(
        columns_with_replacements(docs, n_chars=length("text").cast("long"))
    )
