import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from lanebook.operators import concentration, distribution, rates, shares
from lanebook.operators.profile import profile
from tests.support import collect_rows, table, collect_values


def make_pareto_curve(spark, volumes: list[int]):
    return concentration.pareto_curve(
        table(spark, "key int, n long", enumerate(volumes)), "key"
    )


def pairwise_gini(volumes: list[int]) -> float:
    return sum(abs(a - b) for a in volumes for b in volumes) / (
        2 * len(volumes) * sum(volumes)
    )


def test_other_bucket_groups_only_shares_strictly_below_threshold(spark):
    counts_df = table(
        spark, "kind string, n long", [("a", 192), ("b", 4), (None, 3), ("rest", 1)]
    )
    assert collect_rows(
        shares.shares_with_other_bucket(counts_df, "kind", 0.02, "rest")
    ) == [
        ("a", 192, 0.96, "96.0%", 1),
        ("b", 4, 0.02, "2.0%", 2),
        ("rest", 4, 0.02, "2.0%", 3),
    ]


def test_all_values_are_kept_when_every_share_equals_threshold(spark):
    counts_df = table(spark, "kind string, n long", [(str(i), 1) for i in range(50)])
    shares_df = shares.shares_with_other_bucket(counts_df, "kind", 0.02, "rest")
    assert collect_values(shares_df, "sort_no") == [*range(1, 51)]


def test_null_can_be_the_dominant_value_but_loses_ties(spark):
    rows = [(1, None, 2), (1, "a", 1), (2, None, 1), (2, "b", 1), (2, "a", 1)]
    counts_df = table(spark, "key int, value string, n long", rows)
    dominant_df = shares.dominant_value(counts_df, ["key"], "value")
    assert collect_rows(dominant_df) == [(1, None, 2, 3), (2, "a", 1, 3)]


def test_null_outcomes_count_towards_support_but_not_rate(spark):
    outcomes = [("a", True), ("a", False), ("a", None), ("b", None), ("b", None)]
    counts_df = rates.with_outcome_counts(
        table(spark, "key string, failed boolean", outcomes), col("failed")
    )
    rates_df = rates.rates_by(counts_df, "key")
    assert collect_rows(rates_df) == [("a", 3, 2, 1, 0.5), ("b", 2, 0, 0, None)]
    assert collect_values(rates_df.where(rates.has_min_support(above=2)), "key") == [
        "a"
    ]


def test_fitted_effects_adjust_for_case_mix(spark):
    # Station b has twice a's failure rate per model, but a lower overall rate as it mostly inspects "sturdy".
    station_a_rows = [("a", "frail", 900, 900, 360), ("a", "sturdy", 100, 100, 5)]
    station_b_rows = [("b", "frail", 100, 100, 80), ("b", "sturdy", 900, 900, 90)]
    schema = "station string, model string, n long, n_judged long, n_failed long"
    fitted_df = rates.fit_effects(
        table(spark, schema, station_a_rows + station_b_rows), "station", ["model"], 10
    )
    effect_by_station = dict(collect_rows(fitted_df, "station", "effect"))
    assert effect_by_station["b"] / effect_by_station["a"] == pytest.approx(2, rel=0.01)


@pytest.mark.parametrize(
    "volumes", [[4, 4, 4], [0, 0, 0, 1], [2, 5], [2**61, 2**60, 1, 1, 1, 1, 7]]
)
def test_gini_matches_pairwise_definition(spark, volumes):
    (summary,) = collect_rows(concentration.gini(make_pareto_curve(spark, volumes)))
    assert summary == (
        len(volumes),
        sum(volumes),
        pytest.approx(pairwise_gini(volumes)),
    )


def test_gini_is_null_for_empty_input(spark):
    assert collect_rows(concentration.gini(make_pareto_curve(spark, []))) == [
        (0, 0, None)
    ]


@pytest.mark.parametrize(
    ("volumes", "cutoff"), [([3, 2, 1, 1, 1], [(1, "38%")]), ([1] * 4, [])]
)
def test_pareto_cutoff_at_20_percent_requires_five_keys(spark, volumes, cutoff):
    cutoff_df = concentration.pareto_cutoff(make_pareto_curve(spark, volumes), at=0.2)
    assert collect_rows(cutoff_df, "rank_no", "label") == cutoff


def test_top_share_handles_tied_volumes_at_cutoff(spark):
    volumes = [9, 5, 5, 5, *[1] * 11]
    df = table(spark, "key int, n long", enumerate(volumes)).withColumn(
        "group", lit("g")
    )
    assert collect_rows(
        concentration.concentration_by(df, ["group"], "key", top=0.2)
    ) == [("g", 15, 35, pytest.approx(pairwise_gini(volumes)), 19 / 35, 0)]


@pytest.mark.parametrize("shape", ["distinct", "one hot value", "two values"])
def test_quantiles_are_exact_for_large_input(spark, as_if_large, shape):
    rng = random.Random(2)
    size = 3 * distribution.SINGLE_TASK_VALUES
    values = {
        "distinct": [rng.lognormvariate(0, 5) for _ in range(size)],
        "one hot value": [0.4 if i % 3 == 0 else rng.random() for i in range(size)],
        "two values": [float(i % 2) for i in range(size)],
    }[shape]
    probabilities = [0.5, 0, 0.25, 0.2501, 0.9999, 1]
    df = table(spark, "x double", [*values, None]).withColumn("minus.x", -col("x"))
    assert distribution.exact_quantiles(df, df.columns, probabilities) == {
        "x": pytest.approx(np.quantile(values, probabilities), rel=1e-12),
        "minus.x": pytest.approx(
            np.quantile(np.negative(values), probabilities), rel=1e-12
        ),
    }


def test_profile_interpolates_quartiles_and_skips_text(spark):
    rows = [(1, "", None), (2, None, None), (3, "a", None), (10, "b", None)]
    assert collect_rows(
        profile(table(spark, "number int, text string, unset long", rows))
    ) == [
        ("number", "int", 4, 0, 1.0, 1.75, 2.5, 4.0, 4.75, 10.0),
        ("text", "string", 4, 1, *[None] * 6),
        ("unset", "bigint", 4, 4, *[None] * 6),
    ]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 0.5, 1, 2], [(0, -0.5, 0.5, 2), (1, 0.5, 1.5, 1), (2, 1.5, 2.5, 1)]),
        ([0, 2, None], [(0, -0.5, 0.5, 1), (1, 0.5, 1.5, 0), (2, 1.5, 2.5, 1)]),
        ([3, 3], [(0, 3, 3, 2)]),
        ([None], []),
    ],
)
def test_histogram_bins_include_their_upper_edge(spark, values, bins):
    assert (
        collect_rows(
            distribution.histogram(table(spark, "x double", values), "x", bins=3)
        )
        == bins
    )


def test_correlations_use_average_rank_for_ties(spark):
    pairs = [(1, 0.1), (1, 0.4), (2, 0.4), (9, 0.2), (30, 0.9)]
    df = table(spark, "x long, y double", [*pairs, (5, None)])
    correlations_df = distribution.correlations(df, "x", "y")
    expected = [
        pd.DataFrame(pairs).corr(method)[0][1] for method in ("pearson", "spearman")
    ]
    assert collect_rows(correlations_df) == [pytest.approx((5, *expected))]


def test_correlations_are_null_for_constant_column(spark):
    df = table(spark, "x long, y double", [(1, 0.1), (2, 0.1), (3, 0.1)])
    assert collect_rows(distribution.correlations(df, "x", "y")) == [(3, None, None)]
