"""Per-step and per-rule recipe metrics, computed in a single table scan."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from lanebook.functions.text import named
from lanebook.operators.cleaning import to_edit_table
from lanebook.operators.rows import create_literal_df
from lanebook.recipes.steps import MassEdit, Recipe, RemoveRows, require_applicable
from lanebook.schema import INT, LONG, TEXT, columns

_EFFECTS_SCHEMA = columns(
    step_no=INT,
    op=TEXT,
    header_name=TEXT,
    rows_in=LONG,
    rows_out=LONG,
    cells_changed=LONG,
)
_USAGE_SCHEMA = columns(
    step_no=INT, header_name=TEXT, from_value=TEXT, to_value=TEXT, n_hits=LONG
)


def step_effects(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row per step with its counts of input rows, output rows and changed cells."""
    if not recipe:
        return create_literal_df(df.sparkSession, [], _EFFECTS_SCHEMA)
    step_metrics = [
        struct(
            lit(step_no),
            lit(step.op),
            lit(step.column),
            count_if(f"_kept_{step_no - 1}"),
            count_if(f"_kept_{step_no}"),
            count_if(f"_changed_{step_no}") if isinstance(step, MassEdit) else lit(0),
        ).cast(_EFFECTS_SCHEMA)
        for step_no, step in enumerate(recipe, start=1)
    ]
    return (
        _trace(df, recipe)
        .agg(array(*step_metrics).alias("steps"))
        .select(inline("steps"))
    )


def rule_usage(
    df: DataFrame, recipe: Recipe, weight: Column | None = None
) -> DataFrame:
    """Return one row per mass-edit step and source value, with its matching row count ``n_hits``.

    If ``df`` is pre-aggregated, ``weight`` is the number of source rows that each row represents.
    """
    spark = df.sparkSession
    edit_steps = {
        i: step for i, step in enumerate(recipe, start=1) if isinstance(step, MassEdit)
    }
    if not edit_steps:
        return create_literal_df(spark, [], _USAGE_SCHEMA)
    rules = reduce(
        DataFrame.unionByName,
        (
            to_edit_table(spark, step.edits).withColumns(
                {"step_no": lit(step_no), "header_name": lit(step.column)}
            )
            for step_no, step in edit_steps.items()
        ),
    )
    step_inputs = [
        struct(
            lit(step_no).alias("step_no"), col(f"_seen_{step_no}").alias("from_value")
        )
        for step_no in edit_steps
    ]
    traced = _trace(
        df.withColumn("_weight", lit(1) if weight is None else weight), recipe
    )
    cells = traced.select("_weight", inline(array(*step_inputs)))
    hits = cells.groupBy("step_no", "from_value").agg(F.sum("_weight").alias("n_hits"))
    return (
        rules.join(hits, ["step_no", "from_value"], "left")
        .fillna(0)
        .select(*_USAGE_SCHEMA.names)
    )


def _trace(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Apply the recipe with per-step trace columns, flagging rows instead of dropping them."""
    df = df.withColumn("_kept_0", lit(True))
    for step_no, step in enumerate(recipe, start=1):
        require_applicable(df, step, step_no)
        is_retained = col(f"_kept_{step_no - 1}")
        if isinstance(step, RemoveRows):
            is_retained &= ~step.selection()
        elif isinstance(step, MassEdit):
            cell = named(step.column).cast("string")
            input_col = f"_seen_{step_no}"
            df = step.apply(df.withColumn(input_col, when(is_retained, cell)))
            df = df.withColumn(
                f"_changed_{step_no}", is_retained & ~cell.eqNullSafe(col(input_col))
            )
        else:
            df = step.apply(df)
        df = df.withColumn(f"_kept_{step_no}", is_retained)
    return df
