"""Open, copy, validate and denormalise the stored relational model."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    size,
    sort_array,
    when,
)

from lanebook.operators.dimensions import KEY_CODEC
from lanebook.operators.joins import lookup_join
from lanebook.operators.keys import KeyConstraint
from lanebook.plans.normalise import Tables, resolve_station_employees
from lanebook.runtime import files
from lanebook.runtime.parallel import parallel_map
from lanebook.schema import (
    DEFECT_SEPARATOR,
    MODEL_SCHEMAS,
    PARENT_TABLES,
    PRIMARY_KEY,
    RECORD_SCHEMA,
    TEXT,
)
from lanebook.sources.database import Database, DatabaseTable
from lanebook.sources.tables import CatalogTable, ParquetTable

Model = Mapping[str, ParquetTable]

_FACT_KEY = [PRIMARY_KEY["inspections"]]

# The seven primary keys and the six foreign keys that reference them.
DECLARED_KEYS = tuple(
    KeyConstraint(
        table,
        key,
        used_by=[child for child, parents in PARENT_TABLES.items() if table in parents],
    )
    for table, key in PRIMARY_KEY.items()
)

# Join keys used for dimension lookups. A duplicate code causes join fan-out.
UNIQUE_JOIN_KEYS = (
    KeyConstraint("stations", "station_code", "unique"),
    KeyConstraint("defects", "defect_code", "unique"),
)


@dataclass(frozen=True, eq=False)
class StoredModel(Mapping[str, ParquetTable]):
    """The seven tables under a folder, keyed by name, as of the last complete load.

    Each load writes to ``loads/<run id>`` and commits by adding one marker file to ``current``, so
    readers switch to all seven new tables atomically on any file system. Earlier loads remain
    until a retention policy removes them. If there is no marker, the tables are located directly
    under the folder. If ``namespace`` is set, they are also registered in the catalog.
    """

    spark: SparkSession
    folder: str
    namespace: str | None = None

    def __getitem__(self, name: str) -> ParquetTable:
        committed_loads = self._adopted()
        path = (
            self.draft(committed_loads[-1][1])[name].path
            if committed_loads
            else f"{self.folder}/{name}"
        )
        if self.namespace is None:
            return ParquetTable(self.spark, path, MODEL_SCHEMAS[name])
        return CatalogTable(
            self.spark, path, MODEL_SCHEMAS[name], f"{self.namespace}.{name}"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(MODEL_SCHEMAS)

    def __len__(self) -> int:
        return len(MODEL_SCHEMAS)

    def draft(self, run_id: str) -> Model:
        """Return the tables of the given load, whether or not it is complete."""
        folder = f"{self.folder}/loads/{run_id}"
        return {
            name: ParquetTable(
                self.spark, f"{folder}/{name}", MODEL_SCHEMAS[name], codec=KEY_CODEC
            )
            for name in MODEL_SCHEMAS
        }

    def adopt(self, run_id: str) -> None:
        """Commit a complete load as the current version. Pass an earlier load to roll back."""
        version, current_run_id = max(self._adopted(), default=(0, None))
        if current_run_id != run_id:
            files.touch(self.spark, f"{self.folder}/current/{version + 1}-{run_id}")
        if self.namespace is not None:
            for table in self.values():
                table.relocate()

    def _adopted(self) -> list[tuple[int, str]]:
        markers = files.glob_paths(self.spark, self.folder, "current/[0-9]*-*")
        parsed_markers = (marker.rsplit("/", 1)[1].split("-", 1) for marker in markers)
        return sorted((int(version), run_id) for version, run_id in parsed_markers)


def open_model(
    spark: SparkSession, folder: str, namespace: str | None = None
) -> StoredModel:
    """Open the model under ``folder``, using catalog tables if a namespace is given."""
    return StoredModel(spark, folder, namespace)


def read_model(model: Model) -> dict[str, DataFrame]:
    return {name: table.read() for name, table in model.items()}


def write_model(spark: SparkSession, tables: Tables, folder: str) -> Model:
    """Write some or all of the model's tables under ``folder``, overwriting existing ones."""
    model = {
        name: table
        for name, table in open_model(spark, folder).items()
        if name in tables
    }
    parallel_map(spark, lambda name: model[name].replace(tables[name]), model)
    return model


def publish_model(
    spark: SparkSession, tables: Tables, database: Database
) -> dict[str, DataFrame]:
    """Overwrite the database tables, creating them if needed, and read them back."""
    targets = [
        DatabaseTable(spark, database, name, MODEL_SCHEMAS[name]) for name in tables
    ]
    for target in targets:
        target.create()
    parallel_map(spark, lambda target: target.replace(tables[target.name]), targets)
    return {target.name: target.read() for target in targets}


def compute_table_stats(tables: Tables) -> DataFrame:
    """Compute each table's row count, null count, text length and key range to detect data loss."""

    def compute_stats(name: str, table: DataFrame) -> DataFrame:
        string_cols = [field.name for field in table.schema if field.dataType == TEXT]
        zero = lit(0).cast("long")
        return table.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            sum((count_if(col(c).isNull()) for c in table.columns), zero).alias(
                "n_null_cells"
            ),
            sum((coalesce(F.sum(length(c)), zero) for c in string_cols), zero).alias(
                "n_text_chars"
            ),
            F.min(PRIMARY_KEY[name]).alias("min_id"),
            F.max(PRIMARY_KEY[name]).alias("max_id"),
        )

    return reduce(
        DataFrame.unionByName,
        (compute_stats(name, table) for name, table in tables.items()),
    )


def join_inspection_stations(tables: Tables) -> DataFrame:
    """Left join inspections to their station and inspector, which are null for unmatched keys."""
    return lookup_join(
        tables["inspections"],
        resolve_station_employees(tables),
        ["station_employee_id"],
        "left",
        salt_by=_FACT_KEY,
    )


def denormalise_inspections(tables: Tables) -> DataFrame:
    """Join each inspection to its station, inspector, vehicle and sorted ``defect_codes``."""
    links = tables["inspection_defects"].dropna(subset="inspection_id")
    defect_codes = lookup_join(links, tables["defects"].dropna(), ["defect_id"])
    defect_lists = defect_codes.groupBy("inspection_id").agg(
        collect_set("defect_code").alias("defect_codes")
    )
    with_dimensions = lookup_join(
        join_inspection_stations(tables),
        tables["vehicles"],
        ["vehicle_id"],
        "left",
        salt_by=_FACT_KEY,
    )
    with_defects = with_dimensions.join(defect_lists, "inspection_id", "left")
    return with_defects.withColumn(
        "defect_codes", sort_array(coalesce("defect_codes", array()))
    )


def flatten(tables: Tables) -> DataFrame:
    """Flatten the model into one record per inspection for the report and analyses."""
    defect_codes = col("defect_codes")
    defects = when(size(defect_codes) > 0, array_join(defect_codes, DEFECT_SEPARATOR))
    flattened = denormalise_inspections(tables).withColumn("defects", defects)
    return flattened.select("inspection_id", *RECORD_SCHEMA.names)
