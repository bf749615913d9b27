import pytest
from pyspark.sql.functions import length, lit

from lanebook.llm.corpus import join_findings, doc_key
from lanebook.llm.sieve import prefilter_by_bitmap, sparse_join
from lanebook.runtime.scratch import materialise
from tests.llm.corpora import make_corpus, make_edge_case_rows
from tests.support import collect_rows, collect_values


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(
    spark, as_if_large
):
    df = spark.range(100_000).withColumns({"slot": lit(1), "bits": lit(2)})
    lookup_df = spark.range(0, 100_000, 100)
    filtered_df = prefilter_by_bitmap(df, "id", lookup_df, "id")
    assert filtered_df.columns == df.columns
    assert 1000 <= filtered_df.count() < 1010
    assert collect_values(
        sparse_join(df, lookup_df, ["id"], "id"), "id"
    ) == collect_values(lookup_df, "id")


@pytest.mark.parametrize("routes", ["spark", "as_if_large"])
def test_join_findings_matches_correct_rows_with_null_and_duplicate_ids(
    spark, request, routes
):
    request.getfixturevalue(routes)
    docs = make_corpus(spark, make_edge_case_rows())
    text_length = length("text").alias("size")
    findings = materialise(
        docs.filter("NOT doc_id <=> 9001").select(doc_key(), text_length).distinct()
    )
    joined_df, finding = join_findings(docs, findings)
    assert collect_rows(joined_df, "doc_id", finding["size"]) == [
        row for row in collect_rows(docs, "doc_id", text_length) if row[0] != 9001
    ]
    assert collect_values(join_findings(docs, findings, "left_anti")[0], "doc_id") == [
        9001
    ]
