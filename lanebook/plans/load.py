"""Full load: replace the contents of the seven model tables with cleaned records."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanebook.operators.dimensions import with_surrogate_key
from lanebook.operators.keys import check_keys
from lanebook.plans.clean import read_cleaned_records
from lanebook.plans.model import DECLARED_KEYS, StoredModel
from lanebook.plans.normalise import Tables, build_tables
from lanebook.runtime.scratch import materialise, staging_area, unique_name
from lanebook.runtime.stamps import has_run_marker, write_run_marker
from lanebook.schema import MODEL_SCHEMAS, NATURAL_KEY_TABLES, PRIMARY_KEY

log = logging.getLogger(__name__)


class KeyConstraintError(RuntimeError):
    """The model's tables violate a primary or foreign key constraint."""


def load_export(
    lines: DataFrame,
    model: StoredModel,
    run_id: str | None = None,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Load cleaned exports from a DataFrame of lines, then drop their staging table."""
    with staging_area(lines.sparkSession):
        return load_records(
            materialise(read_cleaned_records(lines, multiline).rows), model, run_id
        )


def load_records(
    records: DataFrame,
    model: StoredModel,
    run_id: str | None = None,
    only: Collection[str] = tuple(MODEL_SCHEMAS),
) -> dict[str, DataFrame]:
    """Build the tables from cleaned records, and return them as stored.

    The tables are written to a draft location and replace the current ones only when all seven are
    complete and pass key validation. A failed load leaves the model unchanged.

    Rerunning with the same ``run_id`` and records resumes an interrupted load, skipping completed
    tables. Surrogate keys depend only on the records, so they are consistent across attempts.
    ``only`` limits the build to a subset of tables, which must include their dependencies.
    """
    spark = records.sparkSession
    run_id = run_id or unique_name("load")
    draft = model.draft(run_id)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        keyed = (
            df
            if name in NATURAL_KEY_TABLES
            else with_surrogate_key(df, PRIMARY_KEY[name])
        )
        draft[name].replace(keyed)
        write_run_marker(spark, draft[name].path, run_id)
        log.info("Loaded table %s.", name)
        return draft[name].read()

    completed_tables = {
        n: draft[n].read()
        for n in draft
        if has_run_marker(spark, draft[n].path, run_id)
    }
    with staging_area(spark):
        tables = build_tables(
            records, set(only) - set(completed_tables), write_table, completed_tables
        )
    if set(tables) == set(MODEL_SCHEMAS):
        require_valid_keys(tables)
        model.adopt(run_id)
    return tables


def require_valid_keys(tables: Tables) -> None:
    """Raise ``KeyConstraintError`` if any primary or foreign key constraint is violated."""
    with staging_area(tables["inspections"].sparkSession):
        violations = (
            check_keys(tables, DECLARED_KEYS).filter(col("n_violations") > 0).collect()
        )
    if violations:
        details = (
            f"{row.table_name}.{row.column_name} ({row.n_violations})"
            for row in violations
        )
        raise KeyConstraintError(f"Violated keys: {', '.join(sorted(details))}.")
