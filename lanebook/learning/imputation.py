"""Impute missing categorical values from rows that match on other columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from lanebook.functions.spelling import fold, ngram_key
from lanebook.operators.joins import lookup_join
from lanebook.operators.shares import count_by, dominant_value
from lanebook.runtime.parallel import parallel_map, run_concurrently
from lanebook.runtime.scratch import materialise

_FEATURES = ("make", "model", "category")

# Ordered from most to least predictive. model_key lets misspelt model names match their variants.
_BACKOFF_LEVELS = (
    ("model", "category"),
    ("model",),
    ("model_key",),
    ("make", "category"),
    ("category",),
)


def predict_body_type(training: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``predicted``: the most frequent body type among the most similar training records.

    The prediction is null only if there is no training data. Counts and lookups run per distinct
    feature combination, so ``records`` is joined only once. It must have a ``src_order`` column.
    """
    counts, vehicles = run_concurrently(
        records.sparkSession,
        lambda: materialise(
            _with_model_key(count_by(training, *_FEATURES, "body_type"))
        ),
        lambda: materialise(_with_model_key(records.select(*_FEATURES).distinct())),
    )
    predictions = materialise(
        predict_with_backoff(counts, vehicles, "body_type", _BACKOFF_LEVELS).drop(
            "model_key"
        )
    )
    return lookup_join(
        records, predictions, _FEATURES, "left", null_safe=True, salt_by=["src_order"]
    )


def predict_with_backoff(
    counts: DataFrame, df: DataFrame, target: str, levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Add ``predicted``: the mode of ``target`` at the first backoff level with a match.

    Each level is a list of join keys between ``df`` and the frequency table ``counts``; null keys
    never match. Falls back to the global mode if no level matches.
    """
    spark = counts.sparkSession

    def build_lookup(level: Sequence[str]) -> DataFrame:
        modes = dominant_value(counts.dropna(subset=list(level)), level, target)
        return materialise(
            modes.select(*level, col(target).alias(f"by_{'_'.join(level)}"))
        )

    joined = df
    for level, lookup in zip(
        levels, parallel_map(spark, build_lookup, levels), strict=True
    ):
        joined = lookup_join(joined, lookup, level, "left")
    global_mode = dominant_value(counts, [], target).select(target).scalar()
    mode_columns = joined.columns[len(df.columns) :]
    return joined.select(
        *df.columns, coalesce(*mode_columns, global_mode).alias("predicted")
    )


def _with_model_key(vehicles: DataFrame) -> DataFrame:
    return vehicles.withColumn("model_key", ngram_key(fold(col("model"))))
