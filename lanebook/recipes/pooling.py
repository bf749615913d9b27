"""Merge the edit rules of multiple recipes into a single lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from lanebook.operators.graphs import resolve_chains
from lanebook.operators.spellings import count_spellings
from lanebook.recipes.documents import extract_edit_rules


def resolve_pooled_edits(
    recipes: DataFrame, df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Resolve each spelling that any recipe edits in the given columns to its final value.

    Conflicting rules are resolved by the greatest recipe name, then the greatest target value.
    Each row has ``final_value`` and ``hops``, or ``loops`` for a cycle, plus ``n_records``, the
    number of rows in ``df`` with that spelling.
    """

    def to_node(value: Column | str) -> Column:
        return struct("header_name", value).cast(
            "struct<column_name: string, spelling: string>"
        )

    changes = extract_edit_rules(recipes).filter(
        col("header_name").isin(*column_names) & (col("from_value") != col("to_value"))
    )
    target = max_by(to_node("to_value"), struct("recipe_name", "to_value"))
    rules = changes.groupBy(to_node("from_value").alias("source")).agg(
        target.alias("target")
    )
    chains = resolve_chains(rules).select("source.*", "end", "hops", "loops")
    return chains.join(
        count_spellings(df, column_names), ["column_name", "spelling"], "left"
    ).select(
        col("column_name").alias("header_name"),
        col("spelling").alias("from_value"),
        col("end.spelling").alias("final_value"),
        col("hops").cast("int"),
        "loops",
        coalesce("n", lit(0)).alias("n_records"),
    )
