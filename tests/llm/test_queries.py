"""Check exact results, accuracy and query plans of the built-in text queries on the sample data."""

import re
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import duckdb
import pandas as pd
import pytest

from lanebook.llm import queries, sql
from lanebook.llm.corpus import SCHEMAS
from tests.llm.test_secrets import reference_pattern_matches
from tests.support import assert_same_table, plan_of, stored_steps

NATIVE_QUERIES = (
    queries.licence_scan,
    queries.benchmark_contamination,
    queries.source_mix,
)
NON_NATIVE_QUERIES = (
    queries.near_duplicates,
    queries.line_dedup,
    queries.quality_rules,
    queries.quality_classifier,
    queries.language_id,
    queries.secret_scan,
    queries.page_text,
)


@pytest.fixture(scope="module")
def outcome(spark, sample_data):
    """Return each query's result and the plans of all steps, grouped as native and non-native."""
    results, plans = {}, []
    for group in (NATIVE_QUERIES, NON_NATIVE_QUERIES):
        with stored_steps() as steps, ThreadPoolExecutor(4) as pool:
            dfs = list(pool.map(lambda query: query(spark, sample_data), group))
        results |= {query: df.toArrow() for query, df in zip(group, dfs, strict=True)}
        plans.append("\n".join(map(plan_of, [*steps, *dfs])))
    return results, plans


@pytest.fixture(scope="module")
def joined(outcome, sample_data):
    """Return a function that joins a query result to documents and labels, asserting one row per document."""
    docs = pd.read_parquet(f"{sample_data}/documents.parquet")
    labels = pd.read_parquet(f"{sample_data}/labels.parquet")

    def join_result(query) -> pd.DataFrame:
        result = outcome[0][query].to_pandas()
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return result.merge(docs, on="doc_id", suffixes=("", "_given")).merge(
            labels, how="left"
        )

    return join_result


def run_sql(data_dir: str, statement: str):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def assign_folds(df: pd.DataFrame, n_folds: int) -> pd.Series:
    return df.doc_id.map(lambda doc_id: crc32(str(doc_id).encode()) % n_folds)


def test_plans_avoid_cross_joins_and_native_queries_stay_in_jvm(outcome):
    native_plans, non_native_plans = outcome[1]
    assert not re.search("Cartesian|NestedLoop", native_plans + non_native_plans)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", native_plans)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rules, sql.TEXT_MEASURES),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["measures", "contamination"],
)
def test_exact_results_match_reference_sql(outcome, sample_data, query, statement):
    expected = run_sql(sample_data, statement)
    assert_same_table(outcome[0][query].select(expected.column_names), expected)


def test_quality_rules_agree_with_labels(joined):
    evaluated = (
        joined(queries.quality_rules).query("not base_failed").dropna(subset="quality")
    )
    assert (evaluated.kept == evaluated.quality).mean() > 0.99


def test_classifier_is_accurate_on_held_out_data_for_both_classes(joined):
    scored = joined(queries.quality_classifier)
    assert (scored.held_out == (assign_folds(scored, 5) == 0)).all()
    assert (scored.predicted == (scored.score >= 0.3)).all()
    positive_rate = scored[scored.held_out].groupby("quality").predicted.mean()
    assert positive_rate[0] < 0.2 and positive_rate[1] > 0.95


def test_held_out_languages_are_identified(joined):
    identified = joined(queries.language_id)
    assert (identified.held_out == (assign_folds(identified, 4) == 2)).all()
    assert (identified.lang_pred == identified.lang)[identified.held_out].mean() > 0.98
    assert identified.rejected.mean() < 0.01


def test_every_licence_line_is_recognised(joined):
    scanned = joined(queries.licence_scan)
    assert (
        (scanned.licences != "") == scanned.text.str.contains("icense|rights reserved")
    ).all()


def test_identical_texts_share_cluster_labelled_by_min_doc_id(joined):
    clusters = joined(queries.near_duplicates)
    assert (clusters.groupby("text").class_id.nunique() == 1).all()
    assert (
        clusters.groupby("class_id").doc_id.transform("min") == clusters.class_id
    ).all()
    assert (
        0.8 * clusters.text.nunique()
        < clusters.is_representative.sum()
        < clusters.text.nunique()
    )


def test_line_dedup_keeps_every_distinct_line_and_removes_long_duplicates(joined):
    deduplicated = joined(queries.line_dedup)
    texts = (deduplicated.text_given, deduplicated.text)
    before, after = (text.str.split("\n").explode().str.strip() for text in texts)
    assert set(before) - {""} == set(after) - {""}
    assert after[after.str.len() >= 20].is_unique


def test_every_source_meets_target_within_tolerance(joined):
    mixed = joined(queries.source_mix)
    sources = mixed.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first")
    )
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.002)
    assert sources.target.sum() == pytest.approx(mixed.text.str.split().str.len().sum())


def test_secret_scan_digest_matches_reference_pattern_spans(joined):
    scanned = joined(queries.secret_scan)
    assert scanned.n_assign.sum() > 0
    for row in scanned.itertuples():
        spans = [
            ":".join(map(str, span)) for span in reference_pattern_matches(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_extracts_text_without_boilerplate_from_every_page(outcome, sample_data):
    extracted = outcome[0][queries.page_text].to_pandas()
    pages = pd.read_parquet(f"{sample_data}/pages.parquet")
    assert sorted(extracted.page_id) == sorted(pages.page_id)
    assert extracted.n_chars.min() > 0 and extracted.template_chars.sum() > 0
    assert not extracted.text.str.contains("©|track\\(|margin:").any()
