"""Incremental load: an insert-only merge of new rows into the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from lanebook.operators.dimensions import (
    remap_foreign_keys,
    build_key_mapping,
    with_surrogate_key,
    lookup_surrogate_key,
)
from lanebook.plans.model import Model, read_model
from lanebook.plans.normalise import Tables, build_tables
from lanebook.runtime.parallel import parallel_map
from lanebook.runtime.scratch import materialise, staging_area
from lanebook.schema import NATURAL_KEY_TABLES, PRIMARY_KEY

# Orphaned foreign keys at or above this limit are ignored: no surrogate key will ever reach them.
_SURROGATE_KEY_LIMIT = 2**62


def merge_records(records: DataFrame, model: Model) -> dict[str, int]:
    """Merge cleaned records into ``model``, and return the number of rows inserted per table.

    Existing rows and keys never change. A row is new unless an existing row has the same values,
    with foreign keys compared by the values of the rows they reference. Parents are appended before
    their children, so the merge is idempotent and a rerun completes an interrupted one.
    ``model`` may be a subset of the seven tables, such as only the vehicles.
    """
    spark = records.sparkSession
    parallel_map(spark, lambda table: table.create(), model.values())
    merge = _Merge(model, records.count())
    with staging_area(spark):
        build_tables(records, list(model), merge.store)
    return merge.added


class _Merge:
    """Appends new rows to each table and tracks the key mappings that child tables need."""

    def __init__(self, model: Model, n_records: int) -> None:
        self.model = model
        self.n_records = n_records
        self.stored = read_model(model)
        self.added = dict.fromkeys(model, 0)
        # Per key column, maps the ids of duplicate rows from earlier loads to the original row's id.
        self.moves: dict[str, DataFrame] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Append the new rows in ``df``, and return all its rows with their existing or new keys."""
        key = PRIMARY_KEY[name]
        if name in NATURAL_KEY_TABLES:
            # Force a sort-merge join: based on compressed size, Spark would broadcast millions of keys.
            existing_keys = self.stored[name].select(key).hint("merge")
            self._append(name, materialise(df.join(existing_keys, key, "anti")))
            return df

        target = remap_foreign_keys(self.stored[name], self.moves)
        keyed = materialise(lookup_surrogate_key(df, target, key, self.n_records))
        is_new = col(key).isNull()
        has_new_rows, has_duplicates = keyed.agg(
            bool_or(is_new), F.max("n_copies") > 1
        ).first()
        if has_duplicates and _get_referencing_tables(self.stored, name):
            self.moves[key] = materialise(build_key_mapping(target, keyed, key))

        matched = keyed.filter(~is_new).select(*target.columns)
        if not has_new_rows:
            return matched
        unmatched = keyed.filter(is_new).select(*df.columns)
        new_rows = with_surrogate_key(
            unmatched, key, _next_surrogate_key(self.stored, name)
        )
        self._append(name, new_rows)
        return matched.unionByName(new_rows)

    def _append(self, name: str, new_rows: DataFrame) -> None:
        self.added[name] = new_rows.count()
        if self.added[name]:
            self.model[name].append(new_rows)


def _get_referencing_tables(tables: Tables, name: str) -> list[DataFrame]:
    """Return the other tables that reference this table's primary key."""
    key = PRIMARY_KEY[name]
    return [
        table
        for other_name, table in tables.items()
        if other_name != name and key in table.columns
    ]


def _next_surrogate_key(tables: Tables, name: str) -> int:
    """Return the highest key plus one, including orphaned foreign keys so they are never reused."""
    key = PRIMARY_KEY[name]
    is_below_limit = col(key) < _SURROGATE_KEY_LIMIT
    foreign_keys = (
        child.select(key).filter(is_below_limit)
        for child in _get_referencing_tables(tables, name)
    )
    used_keys = reduce(DataFrame.unionByName, foreign_keys, tables[name].select(key))
    return (used_keys.agg(F.max(key)).first()[0] or 0) + 1
