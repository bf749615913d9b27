"""Typed tables that can be created, replaced, appended to and read."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lanebook.operators.rows import conform_to_schema, create_literal_df
from lanebook.runtime import files


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet folder with a fixed schema. Columns are always resolved by name."""

    spark: SparkSession
    path: str
    schema: StructType
    codec: str | None = field(default=None, kw_only=True)

    def create(self) -> None:
        """Create an empty table with this schema if none exists."""
        if not files.exists(self.spark, self.path):
            self.replace(create_literal_df(self.spark, [], self.schema))

    def replace(self, df: DataFrame) -> None:
        self._save(safe_overwrite_writer(conform_to_schema(df, self.schema), self.path))

    def append(self, df: DataFrame) -> None:
        self._save(conform_to_schema(df, self.schema).write.mode("append"))

    def read(self) -> DataFrame:
        """Read the current rows; later appends are not visible in the returned DataFrame."""
        return self.spark.read.schema(self.schema).parquet(files.escape_glob(self.path))

    def _save(self, writer: DataFrameWriter) -> None:
        writer.parquet(self.path, compression=self.codec)


@dataclass(frozen=True)
class CatalogTable(ParquetTable):
    """A Parquet table that is also registered under ``name``, for use from Spark SQL."""

    name: str

    def create(self) -> None:
        """Register the table if it is not in the catalog, preserving existing data at ``path``."""
        if not self.spark.catalog.tableExists(self.name):
            files.make_folder(self.spark, self.path)
            self.spark.catalog.createTable(self.name, self.path, "parquet", self.schema)

    def relocate(self) -> None:
        """Set the catalog table's location to ``path``."""
        self.create()
        location = "'" + self.path.replace("\\", "\\\\").replace("'", "\\'") + "'"
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _save(self, writer: DataFrameWriter) -> None:
        self.create()
        writer.insertInto(self.name)


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` contains only Spark output.

    Spark's overwrite mode deletes everything in the target folder, so this guards against typos.
    """
    if not files.contains_only_spark_output(df.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that are not the output of an earlier run."
        )
    return df.write.mode("overwrite")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any table at ``path``, and read it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return ParquetTable(df.sparkSession, path, df.schema).read()
