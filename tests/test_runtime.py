from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lanebook.runtime.parallel import parallel_map
from lanebook.runtime.scratch import materialise, get_checkpoint_dir, staging_area
from lanebook.runtime.stamps import has_run_marker, write_run_marker


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_materialise_writes_under_checkpoint_dir(spark):
    materialised_df = materialise(spark.range(5))
    assert materialised_df.count() == 5
    assert local_path(materialised_df.inputFiles()[0]).is_relative_to(
        local_path(get_checkpoint_dir(spark))
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_staging_area_cleans_up_only_its_own_files_on_failure(spark):
    outside_df = materialise(spark.range(3))
    with pytest.raises(ZeroDivisionError), staging_area(spark) as staging_dir:
        for staged_df in parallel_map(
            spark, materialise, [spark.range(1), spark.range(2)]
        ):
            assert local_path(staged_df.inputFiles()[0]).is_relative_to(
                local_path(staging_dir)
            )
        raise ZeroDivisionError
    assert not local_path(staging_dir).exists()
    assert outside_df.count() == 3


def test_parallel_map_waits_for_all_actions_before_raising(spark):
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        parallel_map(
            spark,
            lambda n: completed_counts.append(spark.range(6 // n).count()),
            [0, 1, 2],
        )
    assert sorted(completed_counts) == [3, 6]


def test_run_marker_is_scoped_to_run_id(spark, tmp_path):
    write_run_marker(spark, str(tmp_path), "monday")
    assert has_run_marker(spark, str(tmp_path), "monday")
    assert not has_run_marker(spark, str(tmp_path), "tuesday")
    with pytest.raises(ValueError, match="run id"):
        write_run_marker(spark, str(tmp_path), "../elsewhere")
