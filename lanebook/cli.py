"""Command-line interface, run with ``python -m lanebook`` or ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lanebook.plans import model
from lanebook.plans.clean import read_cleaned_records
from lanebook.plans.corrections import CorrectedStore
from lanebook.plans.merge import merge_records
from lanebook.plans.report import DEFAULTS, ReportSettings
from lanebook.plans.stages import STAGES, InspectionJob, StageFailed
from lanebook.queries import all_queries
from lanebook.recipes.documents import read_recipe_files
from lanebook.recipes.loading import load_recipe
from lanebook.runtime.scratch import materialise, staging_area, unique_name
from lanebook.sources.database import Database
from lanebook.sources.delimited import COMMA
from lanebook.sources.lines import read_lines
from lanebook.streaming.job import read_record_stream
from lanebook.streaming.loading import CleanRecordsJob, FactLoadJob, VehicleUpsertJob
from lanebook.streaming.monitoring import (
    DailyVolumeJob,
    OpenFailuresJob,
    StationRatesJob,
)

_STREAM_JOBS = {
    "cleaned-records": lambda spark, args: CleanRecordsJob(
        spark, args.output, load_recipe(read_recipe_files(spark, args.recipe))
    ),
    "new-facts": lambda spark, args: FactLoadJob(
        spark, args.output, model.read_model(model.open_model(spark, args.model))
    ),
    "vehicles": lambda spark, args: VehicleUpsertJob(spark, args.output),
    "station-rates": lambda spark, args: StationRatesJob(spark, args.output),
    "daily-volume": lambda spark, args: DailyVolumeJob(spark, args.output),
    "open-failures": lambda spark, args: OpenFailuresJob(spark, args.output),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lanebook").setLevel(logging.INFO)
    try:
        args.command(args)
    except StageFailed as error:
        print(
            f"{error}\nTo resume, run again with --run-id {error.run_id}",
            file=sys.stderr,
        )
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    """Ingest CSV files, clean them, load the seven tables and write the report."""
    job = InspectionJob(
        _get_spark_session(),
        args.output,
        landing=args.landing,
        recipe=args.recipe,
        labels=args.labels,
        sep=args.sep,
        multiline=args.multiline,
        settings=ReportSettings(support_above=args.support_above),
    )
    print(f"Finished run {job.run(args.stages, args.run_id)}.")


def _correct(args: argparse.Namespace) -> None:
    """Bring a raw table up to date with republished files, and log what each one changed."""
    spark = _get_spark_session()
    with staging_area(spark):
        n_new = CorrectedStore(spark, args.output).apply(
            read_lines(spark, args.landing), args.sep
        )
    print(f"{n_new} new deliveries")


def _merge(args: argparse.Namespace) -> None:
    """Add a cleaned export to the seven tables, keeping their rows and keys."""
    spark = _get_spark_session()
    with staging_area(spark):
        export = read_cleaned_records(read_lines(spark, args.export), multiline=True)
        quarantine_path = (
            args.quarantine or f"{args.model}/quarantine/{unique_name('merge')}"
        )
        n_rejected = export.set_aside(quarantine_path)
        insert_counts = merge_records(
            materialise(export.rows), model.open_model(spark, args.model)
        )
    print(f"{n_rejected} lines set aside in {quarantine_path}")
    for table, n_rows in insert_counts.items():
        print(f"{table}: {n_rows} rows added")


def _publish(args: argparse.Namespace) -> None:
    """Copy the seven tables into a relational database, replacing what it holds of them."""
    spark = _get_spark_session()
    tables = model.read_model(model.open_model(spark, args.model))
    published = model.publish_model(
        spark, tables, Database(args.url, connections=args.connections)
    )
    model.compute_table_stats(published).show(truncate=False)


def _stream(args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files of records that arrive in a folder."""
    spark = _get_spark_session()
    job = _STREAM_JOBS[args.job](spark, args)
    records = read_record_stream(spark, args.inbox, args.max_files)
    if args.every:
        job.start(records, args.every).awaitTermination()
    else:
        for table_path in job.catch_up(records):
            print(f"The current table is in {table_path}")
    job.result().show()


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result = all_queries()[args.name](_get_spark_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("lanebook").getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lanebook", description="Jobs for vehicle-inspection records."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    for handler in (_run, _correct, _merge, _publish, _stream, _query, _list):
        name = handler.__name__.lstrip("_")
        parsers[name] = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parsers[name].set_defaults(command=handler)

    add = parsers["run"].add_argument
    add("--output", required=True, help="folder for the outputs of all stages")
    add("--landing", help="delivered CSV file or folder; needed to ingest")
    add("--recipe", help="cleaning recipe as JSON; needed to clean")
    add("--labels", help="CSV file with the columns category and legend")
    add(
        "--sep",
        default=COMMA,
        help="separator of the delivered files (default: a comma)",
    )
    add("--multiline", action="store_true", help="let quoted cells hold line breaks")
    add(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="run only these stages",
    )
    add("--run-id", help="id of an interrupted run to resume")
    add(
        "--support-above",
        type=int,
        default=DEFAULTS.support_above,
        help="rate only groups with more records than this (default: %(default)s)",
    )

    add = parsers["correct"].add_argument
    add("--landing", required=True, help="delivered CSV file or folder")
    add(
        "--output",
        required=True,
        help="folder for the rows, the change log and the quarantine",
    )
    add(
        "--sep",
        default=COMMA,
        help="separator of the delivered files (default: a comma)",
    )

    add = parsers["merge"].add_argument
    add("--export", required=True, help="cleaned tab-separated file or folder")
    add("--model", required=True, help="folder of the seven tables")
    add(
        "--quarantine",
        help="folder for unreadable lines (default: a new one under the model)",
    )

    add = parsers["publish"].add_argument
    add("--model", required=True, help="folder of the seven tables")
    add("--url", required=True, help="JDBC URL of the database")
    add(
        "--connections",
        type=int,
        default=Database.connections,
        help="connections per table",
    )

    jobs = parsers["stream"].add_subparsers(dest="job", required=True)
    for name in _STREAM_JOBS:
        add = jobs.add_parser(name).add_argument
        add("--inbox", required=True, help="folder in which the records arrive")
        add(
            "--output", required=True, help="folder for the job's tables and checkpoint"
        )
        add(
            "--every",
            help="interval such as '10 minutes'; without it, stop once caught up",
        )
        add("--max-files", type=int, help="most files per batch")
        if name == "cleaned-records":
            add("--recipe", required=True, help="cleaning recipe as JSON")
        if name == "new-facts":
            add("--model", required=True, help="folder of the seven tables")

    add = parsers["query"].add_argument
    add("name", choices=all_queries(), metavar="name", help="a name that 'list' shows")
    add("--data", required=True, help="folder with the input tables as Parquet")
    add(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    return parser
