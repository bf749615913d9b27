"""End-to-end tests that run the job through the CLI against files on disk."""

import os

import pytest

from lanebook.cli import main
from lanebook.plans.corrections import CorrectedStore
from lanebook.plans.model import open_model
from lanebook.plans.stages import InspectionJob
from tests.saved_recipes import STANDARD_RECIPE, serialize_recipe
from tests.support import make_records_df, collect_rows, collect_values

HEADER = "PUNKTI_KOOD,TOOTAJA,SOIDUK_ID,YV_KUUPAEV,YLEVAATUSOTSUS,RIKKED,MARK,MUDEL,KATEGOORIA,KERETYYP"


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/1.csv").write_text(
        f"{HEADER}\n"
        "A,1,10,2023-01-01,UNFIT,D1;D2,acme,X-1,M1,VAN\n"
        "A,1,11,2023-01-01,KORRAS,,Q,,M1,VAN\n"
    )
    (tmp_path / "landing/2.csv").write_text(
        f"{HEADER}\nA,1,10,2023-01-02,KORRAS,,BOLT,Z,M1,BOX\n"
    )
    (tmp_path / "recipe.json").write_text(STANDARD_RECIPE)
    (tmp_path / "labels.csv").write_text("category,legend\nM1,car\n")
    paths = {
        "landing": "landing",
        "recipe": "recipe.json",
        "labels": "labels.csv",
        "output": "out",
    }
    options = [f"--{option}={tmp_path / name}" for option, name in paths.items()]
    return lambda *extra_args: main(["run", *options, "--support-above=1", *extra_args])


def test_job_stops_at_failed_stage_and_resumes_after_fix(spark, tmp_path, run, capsys):
    (tmp_path / "recipe.json").write_text(serialize_recipe({"op": "core/column-split"}))
    assert run("--run-id=night") == 1
    assert "Stage clean of run night failed" in capsys.readouterr().err
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["raw"]

    (tmp_path / "recipe.json").write_text(STANDARD_RECIPE)
    assert run("--run-id=night") == 0
    job = InspectionJob(spark, str(tmp_path / "out"))
    counts = dict(collect_rows(job.row_counts()))
    assert [counts[name] for name in ("raw", "cleaned", "inspections", "profile")] == [
        3,
        2,
        2,
        13,
    ]
    assert collect_rows(job.model["vehicles"].read()) == [
        (10, "ACME", "X1", None, "M1", "VAN")
    ]
    assert collect_rows(job.report_table("station_rates")) == [("A", 0.5, 2, "M1")]
    assert collect_rows(job.report_table("category_share"), "legend", "label") == [
        ("car", "100.0%")
    ]

    part_files = set((tmp_path / "out").rglob("part-*"))
    assert run("--run-id=night") == 0
    assert set((tmp_path / "out").rglob("part-*")) == part_files


def test_ingestion_and_export_preserve_multiline_fields(spark, tmp_path, run):
    (tmp_path / "landing/0.csv").write_text(
        'MUDEL,KERETYYP,RIKKED\nZ,BOX,"loose\nwheel"\n'
    )
    assert run("--multiline", "--stages", "ingest", "clean") == 0
    exported_df = InspectionJob(spark, str(tmp_path / "out")).exported()
    ordered_defects = [
        defects for _, defects in collect_rows(exported_df, "src_order", "defects")
    ]
    assert ordered_defects == ["loose\nwheel", "D1;D2", None]


def test_load_and_merge_parse_export_consistently(spark, tmp_path, run, capsys):
    multiline_record = 'A,1,12,2023-01-03,UNFIT,"loose\nwheel",BOLT,Z,M1,BOX'
    (tmp_path / "landing/0.csv").write_text(f"{HEADER}\n{multiline_record}\n")
    assert run("--multiline", "--stages", "ingest", "clean") == 0
    # Inject a synthetic corrupt part file.
    (tmp_path / "out/cleaned/part-99999-x.csv").write_text("MARK\tMUDEL\ncut off\n")
    assert run("--stages", "load") == 0
    options = {"export": "out/cleaned", "model": "merged", "quarantine": "rejected"}
    assert (
        main(
            ["merge", *(f"--{key}={tmp_path / name}" for key, name in options.items())]
        )
        == 0
    )

    for model_dir, quarantine_dir in (
        ("out/model", "out/parsed/quarantine"),
        ("merged", "rejected"),
    ):
        model = open_model(spark, str(tmp_path / model_dir))
        assert model["inspections"].read().count() == 3
        assert collect_values(model["defects"].read(), "defect_code") == [
            "D1",
            "D2",
            "loose\nwheel",
        ]
        assert collect_values(
            spark.read.parquet(str(tmp_path / quarantine_dir)), "line"
        ) == ["cut off"]


def test_republished_file_replaces_previous_rows(spark, tmp_path):
    source_file = tmp_path / "day.csv"
    for landed_at, make in enumerate(("ACME", "BOLT"), start=1_700_000_000):
        source_file.write_text(f"MARK\n{make}\n")
        os.utime(source_file, (landed_at, landed_at))
        assert (
            main(["correct", f"--landing={source_file}", f"--output={tmp_path}/out"])
            == 0
        )
    assert collect_values(CorrectedStore(spark, f"{tmp_path}/out").rows(), "make") == [
        "BOLT"
    ]


@pytest.mark.parametrize("stage", ["clean", "load", "report"])
def test_stage_fails_without_upstream_output(run, capsys, stage):
    assert run("--stages", stage) == 1
    assert f"Stage {stage} of run" in capsys.readouterr().err


def test_incomplete_export_is_not_loaded(tmp_path, run, capsys):
    (tmp_path / "out/cleaned").mkdir(parents=True)
    (tmp_path / "out/cleaned/part-00000.csv").write_text("MARK\nACME\n")
    assert run("--stages", "load") == 1
    assert "no complete export" in capsys.readouterr().err


def test_stream_resumes_from_checkpoint(spark, tmp_path):
    (tmp_path / "recipe.json").write_text(STANDARD_RECIPE)
    paths = {"inbox": "inbox", "recipe": "recipe.json", "output": "job"}
    options = [f"--{option}={tmp_path / name}" for option, name in paths.items()]
    for src_order in (1, 2):
        batch_df = make_records_df(spark, {"src_order": src_order, "make": "acme"})
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        assert main(["stream", "cleaned-records", *options]) == 0
    cleaned_df = spark.read.parquet(f"{tmp_path}/job/cleaned")
    assert collect_rows(cleaned_df, "src_order", "make") == [(1, "ACME"), (2, "ACME")]


def test_lists_queries_and_writes_query_results(spark, tmp_path, sample_data, capsys):
    assert main(["list"]) == 0
    assert "preview_records" in capsys.readouterr().out
    options = [f"--data={sample_data}", f"--output={tmp_path}/q"]
    assert main(["query", "preview_records", *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/q").count() == 6
