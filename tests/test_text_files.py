"""Tests for reading and writing delimited text. The malformed lines are synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest

from lanebook.schema import INT, TEXT, columns
from lanebook.sources import delimited
from lanebook.sources.csv_files import read_csv, read_typed, read_typed_tsv
from lanebook.sources.exports import read_export, write_export
from lanebook.sources.lines import compute_file_offsets, read_lines, with_source_order
from lanebook.sources.multiline import assemble_records
from tests.support import make_landing_df, collect_rows, session_settings, table

SPECIAL_CHARS = "a \"',\t\\#é🔧\r\0\N{BYTE ORDER MARK}" + chr(0xFFFF)


def make_edge_case_rows(chars: str) -> list[tuple[str, ...]]:
    rng = random.Random(5)
    values = ["".join(rng.choices(chars, k=rng.randint(0, 4))) for _ in range(3000)]
    rows = zip(values[::3], values[1::3], values[2::3], strict=True)
    return [*rows, ('",' * 100_000, "NULL", "007")]


def to_csv_line(row: tuple[str, ...], sep: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=sep).writerow(row)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.mark.parametrize("sep", [",", "\t", "|"])
def test_parsing_preserves_edge_case_values(spark, sep):
    rows = make_edge_case_rows(SPECIAL_CHARS)
    text = "\n".join(to_csv_line(row, sep) for row in [("a", "b", "c"), *rows])
    parsed_df = read_typed(
        make_landing_df(spark, f=text), columns(a=TEXT, b=TEXT, c=TEXT), sep=sep
    ).rows
    expected = [
        (line_no, *(value or None for value in row))
        for line_no, row in enumerate(rows, 2)
    ]
    assert collect_rows(parsed_df, "line_no", "a", "b", "c") == expected


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        (row_no, *row)
        for row_no, row in enumerate(make_edge_case_rows(SPECIAL_CHARS + "\n"))
    ]
    df = table(spark, "no long, a string, b string, c string", rows)
    path = str(tmp_path / "export")
    write_export(df.repartition(3), path, {"a": "A"})
    write_export(df, path, {"a": "A"})
    expected = [
        (row_no, *(value or None for value in values)) for row_no, *values in rows
    ]
    assert collect_rows(read_export(spark, path, df.schema, {"a": "A"})) == expected
    assert {f.read_bytes()[:9] for f in (tmp_path / "export").glob("part-*")} == {
        b"no\tA\tb\tc\n"
    }


def test_multi_file_export_preserves_row_order(spark, tmp_path):
    write_export(spark.range(0, 3000, 1, numPartitions=30), str(tmp_path / "export"))
    (tmp_path / "export/part-99999-x.csv").write_text("id\n3000")
    (tmp_path / "export/part-100000-x.csv").write_text("id\n3001")
    lines_df = read_lines(spark, str(tmp_path / "export"))
    parsed_df = read_typed(lines_df, columns(id=TEXT)).rows
    ordered_rows = collect_rows(
        with_source_order(parsed_df, compute_file_offsets(lines_df)), "src_order", "id"
    )
    assert [int(value) for _, value in ordered_rows] == [*range(3002)]
    assert len({src_order for src_order, _ in ordered_rows}) == 3002


def test_columns_are_resolved_from_each_file_header(spark):
    landing_df = make_landing_df(
        spark, f="A\tn\nx\t1\nshort\nNA\t2.0", g="n\tother\tn\n3\ty\t4", h="A\n N/A "
    )
    parsed_df, rejected_df = read_typed(landing_df, columns(a=TEXT, n=INT), {"a": "A"})
    assert collect_rows(rejected_df) == [("f", 3, "too_few_fields", 1, "short")]
    assert collect_rows(parsed_df) == [
        ("f", 2, "x", 1, 0),
        ("f", 4, None, None, 1),
        ("g", 2, None, 3, 0),
        ("h", 2, " N/A ", None, 0),
    ]


def test_multiline_mode_parses_or_rejects_every_line(spark):
    text = 'a\tb\n1\t"two\nlines"\n2\tstray"\n3\tswallowed\n4'
    landing_df = make_landing_df(spark, f=text, g='broken"header\n5\tx')
    parsed_df, rejected_df = read_typed(
        landing_df, columns(a=INT, b=TEXT), multiline=True
    )
    assert collect_rows(parsed_df, "a", "b") == [(1, "two\nlines"), (3, "swallowed")]
    assert collect_rows(rejected_df, "file_name", "line_no", "reason") == [
        ("f", 4, "quoting"),
        ("f", 6, "too_few_fields"),
        ("g", 2, "header"),
    ]


def test_reads_very_wide_and_narrow_files_together(spark):
    padding = "\t" * 50_000
    landing_df = make_landing_df(
        spark, narrow="a\nx", wide=f'{padding}a\n{padding}"y ""z"""'
    )
    parsed_df = read_typed(landing_df, columns(a=TEXT)).rows
    assert collect_rows(parsed_df, "file_name", "a") == [
        ("narrow", "x"),
        ("wide", 'y "z"'),
    ]


def test_schema_inference_covers_all_values_in_all_files(spark, tmp_path):
    (tmp_path / "f").write_text("day\tid\tsize\tnote\n2023-01-02\t1\t2\t3\n")
    (tmp_path / "g").write_text("size\tnote\tid\n2.5\tx\tNA\n")
    typed_df = read_typed_tsv(spark, str(tmp_path))
    assert [dtype for _, dtype in typed_df.dtypes[2:6]] == [
        "date",
        "bigint",
        "string",
        "double",
    ]
    assert collect_rows(typed_df) == [
        ("f", 2, date(2023, 1, 2), 1, "3", 2.0, 0),
        ("g", 2, None, None, "x", 2.5, 0),
    ]


def test_read_csv_unions_files_with_different_headers_as_strings(
    spark, tmp_path, tmp_path_factory
):
    (tmp_path / "f").write_text('z,a\n 1.0 ,"two\nlines"\n 007 , \n')
    (tmp_path / "g").write_text("z,b,a\nNA,x,y\n")
    quarantine_path = str(tmp_path_factory.mktemp("quarantine"))
    trimmed_df = read_csv(spark, str(tmp_path), quarantine=quarantine_path)
    assert collect_rows(
        spark.read.parquet(quarantine_path), "file_name", "line_no"
    ) == [("f", 2), ("f", 3)]
    assert trimmed_df.columns == ["file_name", "line_no", "z", "a", "b"]
    assert collect_rows(trimmed_df) == [
        ("f", 4, "007", None, None),
        ("g", 2, "NA", "y", "x"),
    ]
    multiline_df = read_csv(spark, str(tmp_path / "f"), trim=False, multiline=True)
    assert collect_rows(multiline_df) == [
        ("f", 2, " 1.0 ", "two\nlines"),
        ("f", 4, " 007 ", " "),
    ]


@pytest.mark.parametrize("block_lines", [1, 3, 4096])
def test_records_are_assembled_across_blocks(spark, block_lines):
    valid_records = ['1,"two\n\n""quoted""\nlines"', "2,plain", '"3\nx","4\ny"']
    stray_quote = 'stray"quote,\nswallowed,"'
    unclosed_quote = '6,"never closed\n7,lost'
    text = "\n".join(["a,b", *valid_records, stray_quote, "5,ok", unclosed_quote])
    landing_df = make_landing_df(spark, f=text)
    layouts_df = delimited.with_layout(delimited.read_headers(landing_df, ","), ["a"])
    records_df = assemble_records(
        delimited.body_lines(landing_df, layouts_df), ["file_name"], ",", block_lines
    )
    assert collect_rows(records_df, "line_no", "n_lines", "text") == [
        (2, 4, valid_records[0]),
        (6, 1, valid_records[1]),
        (7, 3, valid_records[2]),
        (12, 1, "5,ok"),
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f"line {i}\r" * (i % 3) for i in range(1, 2001)]
    (tmp_path / "big.csv").write_bytes("\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines_df = read_lines(spark, str(tmp_path / "big.csv"))
    expected = [("big.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    assert collect_rows(lines_df, "file_name", "line_no", "line") == expected


def test_read_lines_uses_relative_paths_and_skips_listed_files(spark, tmp_path):
    input_dir = tmp_path / "in [1]"
    (input_dir / "2023").mkdir(parents=True)
    (input_dir / "2023" / "a+b 100%[x].csv").write_text("one\n")
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"two\nthree\n"))
    (input_dir / "loaded.csv.gz").write_text(
        "not gzip, so opening this file would fail"
    )
    lines_df = read_lines(
        spark, str(input_dir), skip=table(spark, "file_name string", ["loaded.csv.gz"])
    )
    assert collect_rows(lines_df, "file_name", "line_no", "line") == [
        ("2023/a+b 100%[x].csv", 1, "one"),
        ("packed.csv.gz", 1, "two"),
        ("packed.csv.gz", 2, "three"),
    ]


def test_source_order_is_sequential_across_files_sorted_by_name(spark):
    landing_df = make_landing_df(spark, second="d\ne", first="a\nb\nc")
    numbered_df = with_source_order(landing_df, compute_file_offsets(landing_df))
    assert collect_rows(numbered_df, "src_order", "line") == [*enumerate("abcde", 1)]
