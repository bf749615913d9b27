"""End-to-end pipeline tests on a corpus with one synthetic case for each stage to filter."""

from collections import Counter

import pytest

import corpus_pipeline
from lanebook.llm.corpus import SCHEMAS
from lanebook.runtime.scratch import materialise
from tests.llm.corpora import make_edge_case_rows, prose, with_colliding_columns
from tests.support import collect_rows, table, collect_values

FOOTER, ITEM = prose(500, 12), prose(501, 25)
CLEAN_DOCS = {
    doc_id: prose(doc_id, 80, "aa" if doc_id % 2 else "cc") for doc_id in range(40)
}
INJECTED_DOCS = {
    100: "404 / 500",
    101: f"{prose(101, 80)}\n{FOOTER}",
    102: f"{prose(102, 80)}\n{FOOTER}",
    103: CLEAN_DOCS[1],
    104: f"{CLEAN_DOCS[3]} changed",
    105: f"{prose(105, 80)} {ITEM}",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    table(spark, SCHEMAS["benchmark"], [(1, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_filters_only_its_target_cases(spark, data_dir):
    rows = [
        (i, text, "aa" if i % 2 else "cc", "abb"[i % 3], len(text))
        for i, text in CLEAN_DOCS.items()
    ]
    rows += [(doc_id, text, None, "a", None) for doc_id, text in INJECTED_DOCS.items()]
    rows += [
        (*row, None, None, None) for row in make_edge_case_rows() if row[0] != 9004
    ]
    docs = with_colliding_columns(table(spark, SCHEMAS["documents"], rows))

    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialise(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        dropped[name] = Counter(collect_values(input_docs, "doc_id")) - Counter(
            collect_values(docs, "doc_id")
        )
    assert dropped == {
        "language_id": dict.fromkeys([100, 9000, 9001, 9002, 9003, None], 1),
        "line_dedup": {103: 1},
        "near_dedup": {104: 1, 9005: 1},
        "decontamination": {105: 1},
    }
    assert collect_rows(
        docs.filter("doc_id IN (101, 102)"), "doc_id", "text", "n_chars"
    ) == [
        (101, INJECTED_DOCS[101], len(INJECTED_DOCS[101])),
        (102, prose(102, 80), len(prose(102, 80))),
    ]

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    words_by_source = dict(collect_rows(mixed.groupBy("source").sum("n_words")))
    assert words_by_source[None] == 3 * 180
    assert words_by_source["b"] == pytest.approx(2 * words_by_source["a"], abs=2)


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    table(spark, SCHEMAS["documents"], []).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    mixed = corpus_pipeline.run(spark, data_dir)
    assert mixed.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "n_words",
    ]
    assert mixed.isEmpty()
