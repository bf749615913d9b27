import pytest
from lanebook.schema import LONG, TEXT, columns
from lanebook.sources.batches import BatchTable
from lanebook.sources.tables import replace_table
from tests.support import collect_rows, table

SCHEMA = columns(id=LONG, text=TEXT)
ROWS = [(-(2**63), ""), (1, None), (2, " padded "), (2**63 - 1, "ä🔧" * 40_000)]


@pytest.mark.parametrize("name", ["", "plans.txt"], ids=["its folder", "the file"])
def test_replace_table_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / "plans.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path / name))
    assert (tmp_path / "plans.txt").read_text() == "keep me"


def test_batch_table_writes_idempotently_and_ignores_uncommitted_batches(
    spark, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path), columns(id=LONG))
    assert collect_rows(batch_table.read()) == []
    for batch_id in (2, 10, 10):
        batch_table.write(table(spark, "id long", [batch_id]), batch_id)
    spark.range(5).write.parquet(str(tmp_path / "batch=11"))
    assert (batch_table.batches(), batch_table.batches(before=10)) == ([2, 10], [2])
    assert collect_rows(batch_table.read()) == [(2,), (10,)]
