"""Deduplicate the model after a repeated load inserted the same rows under new keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_set, sort_array

from lanebook.operators.dimensions import remap_foreign_keys, build_key_mapping
from lanebook.operators.rows import deduplicate_with_counts
from lanebook.plans.normalise import Tables
from lanebook.runtime.parallel import parallel_map
from lanebook.runtime.scratch import materialise

# Process parents first: duplicate child rows are detectable only after their keys are remapped.
_DEPENDENCY_LEVELS = (("stations", "defects"), ("station_employees",), ("inspections",))


def deduplicate_tables(tables: Tables) -> dict[str, DataFrame]:
    """Deduplicate the five tables with surrogate keys, adding each row's count as ``n_copies``.

    The duplicate with the smallest key is kept, and foreign keys are remapped to it. Null and
    orphaned foreign keys are compared as is. Defect links without an inspection are dropped.
    """
    spark = tables["inspections"].sparkSession
    key_mappings: dict[str, DataFrame] = {}

    def deduplicate_table(name: str) -> DataFrame:
        table = remap_foreign_keys(tables[name], key_mappings)
        key = table.columns[0]
        deduplicated = materialise(deduplicate_with_counts(table, key))
        key_mappings[key] = materialise(build_key_mapping(table, deduplicated, key))
        return deduplicated

    deduplicated_tables: dict[str, DataFrame] = {}
    for level in _DEPENDENCY_LEVELS:
        deduplicated_tables.update(
            zip(level, parallel_map(spark, deduplicate_table, level), strict=True)
        )
    links = deduplicate_with_counts(
        remap_foreign_keys(tables["inspection_defects"], key_mappings),
        "inspection_defect_id",
    )
    valid_links = links.join(
        deduplicated_tables["inspections"], "inspection_id", "left_semi"
    )
    return {
        **deduplicated_tables,
        "inspection_defects": valid_links.select(*links.columns),
    }


def with_defect_ids(inspections: DataFrame, links: DataFrame) -> DataFrame:
    """Add each inspection's sorted ``defect_ids``, or an empty array if it has none."""
    defect_lists = links.groupBy("inspection_id").agg(
        collect_set("defect_id").alias("defect_ids")
    )
    with_defects = inspections.join(defect_lists, "inspection_id", "left")
    return with_defects.withColumn(
        "defect_ids", sort_array(coalesce("defect_ids", array()))
    )
