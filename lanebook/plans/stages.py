"""End-to-end pipeline: ingest, clean, load and report. Stages share only persisted outputs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lanebook.operators.rows import create_literal_df
from lanebook.plans.clean import export_cleaned, read_cleaned_records
from lanebook.plans.ingest import RawStore
from lanebook.plans.load import load_records
from lanebook.plans.model import StoredModel, open_model, read_model
from lanebook.plans.report import (
    DEFAULTS,
    REPORT_TABLES,
    ReportSettings,
    publish_report,
)
from lanebook.recipes.documents import read_recipe_files
from lanebook.recipes.loading import load_recipe
from lanebook.recipes.steps import Recipe
from lanebook.runtime import files
from lanebook.runtime.parallel import run_concurrently
from lanebook.runtime.scratch import staging_area, unique_name
from lanebook.runtime.stamps import is_finished, has_run_marker, write_run_marker
from lanebook.schema import ORDERED_RECORD_SCHEMA
from lanebook.sources.dataset import SCHEMAS
from lanebook.sources.delimited import COMMA, QUOTE_OPTIONS
from lanebook.sources.lines import read_lines
from lanebook.sources.tables import ParquetTable

log = logging.getLogger(__name__)

STAGES = ("ingest", "clean", "load", "report")


class StageFailed(RuntimeError):
    """Raised when a stage fails. Downstream stages are not started."""

    def __init__(self, stage: str, run_id: str, cause: Exception) -> None:
        super().__init__(f"Stage {stage} of run {run_id} failed: {cause}")
        self.stage = stage
        self.run_id = run_id


@dataclass(frozen=True)
class InspectionJob:
    """The four-stage pipeline, configured with its inputs and output directory.

    Each input is a path or an equivalent DataFrame, and each stage needs only its own. Ingest uses
    ``landing`` (CSV files or their lines), clean uses ``recipe`` (a JSON file, its row or its
    steps), and report optionally uses ``labels`` (a CSV file or table of category and legend).
    """

    spark: SparkSession
    output: str
    landing: str | DataFrame | None = None
    recipe: str | DataFrame | Recipe | None = None
    labels: str | DataFrame | None = None
    sep: str = COMMA
    multiline: bool = False
    settings: ReportSettings = DEFAULTS

    @property
    def raw(self) -> RawStore:
        return RawStore(self.spark, f"{self.output}/raw")

    @property
    def export_path(self) -> str:
        return f"{self.output}/cleaned"

    @property
    def model(self) -> StoredModel:
        return open_model(self.spark, f"{self.output}/model")

    @property
    def report_path(self) -> str:
        return f"{self.output}/report"

    def run(self, stages: Sequence[str] = STAGES, run_id: str | None = None) -> str:
        """Run the stages in pipeline order, stopping at the first failure, and return the run id.

        Pass the id of an interrupted run to resume it and skip its completed stages.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}.")
        run_id = run_id or unique_name("run")
        for stage in (stage for stage in STAGES if stage in stages):
            if all(
                has_run_marker(self.spark, path, run_id)
                for path in self._output_folders(stage)
            ):
                log.info("Stage %s of run %s is already finished.", stage, run_id)
                continue
            log.info("Starting stage %s of run %s.", stage, run_id)
            try:
                with staging_area(self.spark):
                    self._run_stage(stage, run_id)
            except Exception as error:
                raise StageFailed(stage, run_id, error) from error
            for folder in self._output_folders(stage):
                write_run_marker(self.spark, folder, run_id)
        return run_id

    def exported(self, run_id: str | None = None) -> DataFrame:
        """Return the cleaned export as typed records, parsing it once per run.

        Records are written to ``parsed/records`` and malformed lines to ``parsed/quarantine``.
        """
        if not is_finished(self.spark, self.export_path):
            raise FileNotFoundError(
                f"There is no complete export at {self.export_path}."
            )
        records = self._parsed_records
        run_id = run_id or unique_name("run")
        if not has_run_marker(self.spark, records.path, run_id):
            with staging_area(self.spark):
                lines = read_lines(self.spark, self.export_path)
                export = read_cleaned_records(lines, multiline=True)
                run_concurrently(
                    self.spark,
                    lambda: records.replace(export.rows),
                    lambda: export.set_aside(f"{self.output}/parsed/quarantine"),
                )
            write_run_marker(self.spark, records.path, run_id)
        return records.read()

    def report_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.escape_glob(f"{self.report_path}/{name}"))

    def row_counts(self, report_tables: Sequence[str] = REPORT_TABLES) -> DataFrame:
        """Return the row count of each persisted output."""
        outputs = {
            "raw": self.raw.rows(),
            "cleaned": self._parsed_records.read(),
            **read_model(self.model),
            **{name: self.report_table(name) for name in report_tables},
        }
        counts = (
            df.agg(lit(name).alias("output_name"), count("*").alias("n_rows"))
            for name, df in outputs.items()
        )
        return reduce(DataFrame.unionByName, counts)

    @property
    def _parsed_records(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.output}/parsed/records", ORDERED_RECORD_SCHEMA
        )

    def _run_stage(self, stage: str, run_id: str) -> None:
        match stage:
            case "ingest" if isinstance(self._given("landing"), str):
                self.raw.ingest_folder(self.landing, self.sep, self.multiline)
            case "ingest":
                self.raw.ingest(self.landing, self.sep, self.multiline)
            case "clean":
                if not files.exists(self.spark, self.raw.folder):
                    raise ValueError("the ingest stage has never run")
                export_cleaned(self.raw.rows(), self._load_recipe(), self.export_path)
            case "load":
                load_records(self.exported(run_id), self.model, run_id)
            case "report":
                records = self.exported(run_id)
                publish_report(
                    records, self._label_table(), self.report_path, self.settings
                )

    def _output_folders(self, stage: str) -> list[str]:
        return {
            "ingest": [self.raw.folder],
            "clean": [self.export_path],
            "load": [table.path for table in self.model.values()],
            "report": [f"{self.report_path}/{name}" for name in REPORT_TABLES],
        }[stage]

    def _given(self, name: str) -> str | DataFrame | Recipe:
        if getattr(self, name) is None:
            raise ValueError(f"no {name} was given")
        return getattr(self, name)

    def _load_recipe(self) -> Recipe:
        source = self._given("recipe")
        if isinstance(source, str):
            source = read_recipe_files(self.spark, source)
        return load_recipe(source) if isinstance(source, DataFrame) else source

    def _label_table(self) -> DataFrame:
        schema = SCHEMAS["category_labels"]
        if isinstance(self.labels, str):
            return self.spark.read.csv(
                self.labels, schema, header=True, enforceSchema=False, **QUOTE_OPTIONS
            )
        return (
            create_literal_df(self.spark, [], schema)
            if self.labels is None
            else self.labels
        )
