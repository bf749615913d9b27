"""Test approximate queries against error bounds and ML models against held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from lanebook.learning import convergence, merges
from lanebook.learning.imputation import predict_body_type
from lanebook.learning.risk import score_risk, train_risk_model
from lanebook.learning.segments import cluster_mixes
from lanebook.operators.spellings import count_spellings
from lanebook.plans.clean import with_source_headers
from lanebook.queries import estimates, inputs, predictions, spellings
from lanebook.recipes.documents import extract_edit_rules
from lanebook.runtime.scratch import materialise
from lanebook.schema import RECORD_SCHEMA
from lanebook.sources.dataset import read_records, read_table
from tests.awkward_data import write_tables
from tests.support import (
    make_record_rows,
    make_records_df,
    collect_rows,
    run_sql,
    table,
    collect_values,
)

pytestmark = pytest.mark.filterwarnings(
    "error::lanebook.learning.convergence.NotConverged"
)

DATED_RECORDS_SQL = """(
    SELECT *, CASE WHEN strftime(try_cast(inspected_on AS DATE), '%Y-%m-%d') = inspected_on
        THEN left(inspected_on, 7) END AS year_month
    FROM inspection_records
)"""


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(true_count: int):
    return pytest.approx(true_count, rel=0.05, abs=3)


def test_approx_reach_is_within_tolerance_for_all_groups_and_totals(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""SELECT station_code, year_month, count(*) AS n, count(DISTINCT vehicle_id) AS n_vehicles
        FROM {DATED_RECORDS_SQL} WHERE station_code || year_month || vehicle_id IS NOT NULL
        GROUP BY CUBE (station_code, year_month) ORDER BY ALL""",
    )
    expected = [
        (*row[:3], approx_count(row[3]))
        for row in zip(*exact_counts.to_pydict().values(), strict=True)
    ]
    assert collect_rows(estimates.approx_station_reach(spark, data_dir)) == expected


def test_approx_profile_is_within_tolerance_for_all_columns(spark, data_dir):
    records = run_sql(data_dir, "FROM inspection_records")
    profile = estimates.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == RECORD_SCHEMA.names
    for row in profile:
        values = records[row.column_name].drop_null().to_pylist()
        assert row.n_missing == records.num_rows - len(values)
        assert row.n_distinct == approx_count(len(set(values)))
        for p, estimate in ((0.25, row.q1), (0.5, row["median"]), (0.75, row.q3)):
            if isinstance(values[0], str):
                assert estimate is None
            else:
                low, high = (
                    int((p + offset) * len(values)) for offset in (-0.01, 0.01)
                )
                assert estimate in sorted(values)[low:high]


def test_risk_model_outperforms_base_rate_on_held_out_months(spark, sample_data):
    def log_loss(failed, risk) -> float:
        return -np.log(np.where(failed, risk, 1 - risk)).mean()

    (base_rate,), (n_held_out,) = (
        run_sql(
            sample_data,
            f"""SELECT avg((decision <> 'KORRAS')::INT) FILTER (year_month < '2023-10'),
            count(*) FILTER (year_month >= '2023-10') FROM {DATED_RECORDS_SQL}""",
        )
        .to_pydict()
        .values()
    )
    scored_pdf = predictions.failure_risk_model(spark, sample_data).toPandas()
    labelled_pdf = scored_pdf.dropna(subset="failed")
    assert len(scored_pdf) == n_held_out
    assert scored_pdf.risk.between(0, 1, inclusive="neither").all()
    assert log_loss(labelled_pdf.failed, labelled_pdf.risk) < 0.97 * log_loss(
        labelled_pdf.failed, base_rate
    )


@pytest.mark.parametrize("training", [[], [{}, {}]], ids=["no records", "only passes"])
def test_risk_model_scores_edge_cases_without_label_leakage(spark, tmp_path, training):
    train_risk_model(make_records_df(spark, *training), str(tmp_path / "model"))
    edge_cases = [
        dict.fromkeys(RECORD_SCHEMA.names),
        {"make": "UNSEEN"},
        {"first_reg_year": -(2**31)},
    ]
    test_df = make_records_df(
        spark, {}, {"decision": "UNFIT", "defects": "D1"}, *edge_cases
    )
    scored_df = score_risk(test_df, str(tmp_path / "model"))
    risks = [risk for _, risk in collect_rows(scored_df, "src_order", "risk")]
    assert all(0 < risk < 1 for risk in risks)
    assert risks[0] == risks[1]


def test_body_type_imputation_is_as_accurate_as_per_model_mode(spark, data_dir):
    train_filter = "coalesce(year_month < '2023-10' AND body_type <> '', false)"
    baseline_pdf = run_sql(
        data_dir,
        f"""SELECT src_order, body_type, guess FROM {DATED_RECORDS_SQL}
        LEFT JOIN (
            SELECT model, mode(body_type) AS guess FROM {DATED_RECORDS_SQL} WHERE {train_filter} GROUP BY model
        ) USING (model) WHERE NOT {train_filter}""",
    ).to_pandas()
    imputed_pdf = predictions.impute_body_type(spark, data_dir).toPandas()
    assert sorted(imputed_pdf.src_order) == sorted(baseline_pdf.src_order)
    assert imputed_pdf.predicted.str.len().gt(0).all()
    labelled_pdf = (
        pd.merge(imputed_pdf, baseline_pdf)
        .dropna(subset="body_type")
        .query("body_type != ''")
    )
    accuracy = (
        labelled_pdf[["predicted", "guess"]].eq(labelled_pdf.body_type, axis=0).mean()
    )
    assert accuracy.predicted >= accuracy.guess - 0.01


def test_imputation_falls_back_to_coarser_groups(spark):
    van = {"make": "BOLT", "model": "CARGO 3", "category": "N1", "body_type": "VAN"}
    train_df = make_records_df(spark, {}, {}, van)
    misspelt = {"model": "cargo-3"}
    unseen = {"model": "?", "category": "N1"}
    test_df = make_records_df(spark, misspelt, unseen, dict.fromkeys(van))
    predicted_df = predict_body_type(train_df, test_df)
    assert collect_rows(predicted_df, "src_order", "predicted") == [
        (1, "VAN"),
        (2, "VAN"),
        (3, "SEDAN"),
    ]
    assert (
        collect_values(predict_body_type(train_df.limit(0), test_df), "predicted")
        == [None] * 3
    )


def test_segments_are_compact_stable_and_independent_of_partitioning(
    spark, sample_data
):
    segmented_df = predictions.station_segments(spark, sample_data)
    stations_pdf = segmented_df.toPandas()
    mixes = np.stack(stations_pdf.mix)
    labels = stations_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    assert np.allclose(mixes.sum(axis=1), 1)
    centroids = np.stack([mixes[labels == k].mean(axis=0) for k in range(5)])
    distances = np.linalg.norm(mixes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(mixes)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.6 * (
        (mixes - mixes.mean(axis=0)) ** 2
    ).sum()
    assert collect_rows(
        cluster_mixes(segmented_df.drop("segment").repartition(7))
    ) == collect_rows(segmented_df)


@pytest.mark.parametrize(("n_mixes", "n_segments"), [(0, 0), (2, 2), (6, 5)])
def test_segment_count_is_capped_by_distinct_mixes(spark, n_mixes, n_segments):
    mixes = [
        [i / 10, 1 - i / 10] for i in range(n_mixes) for _ in range(1 if i else 500)
    ]
    segmented_df = cluster_mixes(table(spark, "mix array<double>", mixes))
    assert set(collect_values(segmented_df, "segment")) == set(range(n_segments))


def area_under_roc(scored_df) -> float:
    evaluate = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate
    return evaluate(scored_df.withColumn("label", col("merged").cast("double")))


def test_merge_scores_predict_held_out_labels(spark, sample_data):
    counts_df = count_spellings(
        with_source_headers(read_records(spark, sample_data)), ["MARK", "MUDEL"]
    )
    rules_df = extract_edit_rules(
        inputs.read_saved_recipe(spark, sample_data, inputs.CATALOGUE_RECIPE)
    )
    labelled_df = materialise(
        merges.generate_candidate_pairs(counts_df, rules_df).dropna()
    )
    is_held_out = pmod(xxhash64("common"), lit(3)) == 0
    scored_df = merges.score_pairs(
        labelled_df.where(~is_held_out), labelled_df.where(is_held_out)
    )
    assert area_under_roc(scored_df) > 0.9


def test_merge_scores_predict_later_reviews_per_column(spark, sample_data):
    reviews_df = read_table(spark, sample_data, "spelling_reviews")
    is_held_out = col("reviewed_on") >= "2023-10-01"
    train_df, test_df = (
        merges.get_reviewed_pairs(reviews_df.where(condition))
        for condition in (~is_held_out, is_held_out)
    )
    unseen_df = test_df.join(train_df, ["column_name", "rare", "common"], "anti")
    scored_df = materialise(merges.score_pairs(train_df, unseen_df))
    for header in ("MARK", "MUDEL"):
        column_scores_df = scored_df.where(col("column_name") == header)
        assert area_under_roc(column_scores_df) > 0.9
        high_confidence_df = column_scores_df.where(col("score") > 0.8)
        assert high_confidence_df.agg(avg(col("merged").cast("int"))).first()[0] > 0.9


def test_candidate_pairs_include_short_variants_and_reformatted_typos(spark):
    pairs = {
        ("X6", "X5"),
        ("KHKZ-982", "KHZ/982"),
        ("rover lannd", "LAND ROVER"),
        ("J", "J2"),
    }
    rows = [
        ("MUDEL", spelling, n)
        for pair in pairs
        for spelling, n in zip(pair, (1, 9), strict=True)
    ]
    counts_df = table(spark, "column_name string, spelling string, n long", rows)
    empty_rules_df = table(
        spark, "header_name string, from_value string, to_value string", []
    )
    assert (
        set(
            collect_rows(
                merges.generate_candidate_pairs(counts_df, empty_rules_df),
                "rare",
                "common",
            )
        )
        == pairs
    )


def test_fit_warns_when_max_iterations_is_reached(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(convergence, "MAX_ITERATIONS", 1)
    pairs = [("MARK", "AB", "A-B", True), ("MARK", "A1", "A2", False)]
    labelled_df = table(
        spark, "column_name string, rare string, common string, merged boolean", pairs
    )
    records_df = make_records_df(spark, {}, {"decision": "UNFIT", "make": "BOLT"})
    mixes_df = table(
        spark, "mix array<double>", [[i / 10, 1 - i / 10] for i in range(9)]
    )
    for fit in (
        lambda: merges.score_pairs(labelled_df, labelled_df),
        lambda: train_risk_model(records_df, str(tmp_path / "model")),
        lambda: cluster_mixes(mixes_df),
    ):
        with pytest.warns(convergence.NotConverged):
            fit()


def test_approx_reach_returns_zero_totals_without_valid_records(spark, tmp_path):
    write_tables(
        tmp_path, {"inspection_records": make_record_rows([{"vehicle_id": None}])}
    )
    assert collect_rows(estimates.approx_station_reach(spark, str(tmp_path))) == [
        (None, None, 0, 0)
    ]


def test_proposed_merges_are_new_and_ranked_by_score(spark, awkward_data):
    proposals_pdf = (
        spellings.learn_spelling_merges(spark, awkward_data)
        .orderBy("rank_no")
        .toPandas()
    )
    pairs = set(zip(proposals_pdf.from_value, proposals_pdf.to_value, strict=True))
    assert proposals_pdf.rank_no.tolist() == [*range(1, len(proposals_pdf) + 1)]
    assert proposals_pdf.score.is_monotonic_decreasing
    assert (proposals_pdf.n_from <= proposals_pdf.n_to).all()
    assert pairs & {("ROOVER", "ROVER"), ("ROVER", "ROOVER")}
    assert not pairs & {("X-1", "X1"), ("X1", "X-1")}
