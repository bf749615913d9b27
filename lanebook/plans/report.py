"""Report on the inspection market and station strictness.

The report is computed from cleaned flat records, never from the loaded inspections. Except for the
preview and the column profile, every table is derived from rate counts: either the output of
``with_rate_counts`` or its sums by station code, station name and category. This lets
``publish_report`` aggregate the records only once for those tables.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat, lit, struct

from lanebook.functions.numbers import format_percent
from lanebook.operators import concentration, distribution, shares
from lanebook.operators.joins import join_on
from lanebook.operators.ordering import (
    top_k,
    largest_first,
    number_rows,
    smallest_first,
)
from lanebook.operators.profile import profile
from lanebook.operators.rates import (
    has_min_support,
    rates_by,
    sum_outcome_counts,
    with_fail_rate,
)
from lanebook.plans.records import with_rate_counts
from lanebook.runtime.parallel import parallel_map, run_concurrently
from lanebook.runtime.scratch import materialise, staging_area
from lanebook.schema import RECORD_SCHEMA
from lanebook.sources.tables import replace_table

REPORT_TABLES = (
    "preview",
    "profile",
    "station_volume",
    "category_share",
    "pareto_curve",
    "pareto_cutoff",
    "gini",
    "station_rates",
    "rate_summary",
    "rate_histogram",
    "extremes",
    "category_rates",
    "annotations",
)


@dataclass(frozen=True)
class ReportSettings:
    """Thresholds and display settings for the report."""

    # Failure rates are reported only for groups with more records than this.
    support_above: int = 1000
    # Categories below this share are grouped into one bucket ("Muud" means "others").
    lump_below: float = 0.02
    lumped_name: str = "Muud"
    # Fraction of stations at which the Pareto cutoff is taken.
    busiest_share: float = 0.2
    histogram_bins: int = 30
    # Number of stations to list at each extreme (strictest and most lenient).
    n_extremes: int = 5
    n_preview_rows: int = 6
    # Label prefixes for the mean and median failure rates.
    mean_caption: str = "Keskmine: "
    median_caption: str = "Mediaan: "


DEFAULTS = ReportSettings()


def station_volume(rate_counts: DataFrame) -> DataFrame:
    """Return the record count ``n`` per station code, including null, ranked busiest first."""
    volumes = shares.roll_up(rate_counts, "station_code")
    return number_rows(volumes, "rank_no", largest_first("n", "station_code"))


def station_curve(rate_counts: DataFrame) -> DataFrame:
    """Compute the Pareto curve of station volumes."""
    return concentration.pareto_curve(
        shares.roll_up(rate_counts, "station_code"), "station_code"
    )


def market_concentration(
    curve: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return one row with the Gini coefficient and Pareto cutoff (null if too few stations)."""
    cutoff = concentration.pareto_cutoff(curve, settings.busiest_share).select(
        struct(
            col("station_code").alias("cutoff_station"),
            col("rank_no").alias("cutoff_rank"),
            "point_share",
            "cum_share",
            "label",
        )
    )
    summary = concentration.gini(curve).withColumn("cutoff", cutoff.scalar())
    return summary.select(col("n_holders").alias("n_stations"), "gini", "cutoff.*")


def category_share(
    rate_counts: DataFrame, labels: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute category shares, grouping small categories and adding legends from ``labels``."""
    bucketed = shares.shares_with_other_bucket(
        rate_counts, "category", settings.lump_below, settings.lumped_name
    )
    labelled = shares.label_values(bucketed, "category", labels, "legend")
    return labelled.select("category", "n", "share", "label", "legend", "sort_no")


def main_categories(rate_counts: DataFrame) -> DataFrame:
    """Return each station's most frequent category, with its count ``n_category`` out of ``n``."""
    dominant = shares.dominant_value(rate_counts, ["station_code"], "category")
    return dominant.withColumnRenamed("n_top", "n_category")


def station_rates(
    rate_counts: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return failure rate, volume and main category for stations above the support threshold."""
    stations = (
        rates_by(rate_counts, "station_code", "category")
        .groupBy("station_code")
        .agg(shares.most_frequent("category").alias("category"), *sum_outcome_counts())
    )
    supported = with_fail_rate(stations).filter(has_min_support(settings.support_above))
    return supported.select("station_code", "fail_rate", "n", "category")


def rate_summary(rates: DataFrame) -> DataFrame:
    """Compute the unweighted mean and exact median of materialised ``station_rates``."""
    summary = distribution.mean_and_median(rates, "fail_rate")
    return summary.toDF("n_stations", "mean_rate", "median_rate")


def with_rate_labels(
    summary: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Add ``mean_label`` and ``median_label`` to a ``rate_summary``; null if the rate is null."""
    captions = {"mean": settings.mean_caption, "median": settings.median_caption}
    return summary.withColumns(
        {
            f"{name}_label": concat(
                lit(text), format_percent(col(f"{name}_rate"), lit(1))
            )
            for name, text in captions.items()
        }
    )


def rate_histogram(rates: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Compute a failure rate histogram from materialised ``station_rates``."""
    return distribution.histogram(rates, "fail_rate", settings.histogram_bins)


def get_extreme_stations(
    rates: DataFrame, rate_counts: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the strictest and most lenient stations, with a row for each name a code has."""

    def rank_stations(side: str, prefix: str, order_by: list[Column]) -> DataFrame:
        ranked = top_k(rates, settings.n_extremes, "place", order_by)
        return ranked.withColumns(
            {"side": lit(side), "label": concat(lit(prefix), "place")}
        )

    extremes = rank_stations(
        "top", "T", largest_first("fail_rate", "station_code")
    ).unionByName(
        rank_stations("bottom", "B", smallest_first("fail_rate", "station_code"))
    )
    names = rate_counts.select("station_code", "station_name").distinct()
    # Safe to broadcast: at most 2 * n_extremes rows.
    return join_on(names, broadcast(extremes), ["station_code"], null_safe=True).select(
        "side",
        "place",
        "label",
        "station_code",
        "station_name",
        "category",
        "fail_rate",
        "n",
    )


def category_rates(
    rate_counts: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Rank the categories above the support threshold by descending failure rate."""
    supported = rates_by(rate_counts, "category").filter(
        has_min_support(settings.support_above)
    )
    ranked = number_rows(supported, "sort_no", largest_first("fail_rate", "category"))
    label = format_percent(col("n_failed"), col("n_judged")).alias("label")
    return ranked.select(
        "category", "fail_rate", "n", label, col("sort_no").cast("int")
    )


def build_chart_annotations(
    report: Mapping[str, DataFrame], settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Build the chart annotations for a published report, one row per chart and mark.

    A mark with only ``x`` or ``y`` is a reference line, and one with both is a point.
    """

    def build_marks(
        df: DataFrame, chart: str, mark: Column | str, **fields: Column | str
    ) -> DataFrame:
        columns = (
            df[field] if isinstance(field, str) else field for field in fields.values()
        )
        return df.select(lit(chart), lit(mark), *columns).toDF("chart", "mark", *fields)

    summary = report["rate_summary"].dropna(subset="mean_rate")
    single_row = report["gini"]
    stations = report["extremes"].select("label", "n", "fail_rate").distinct()
    cutoff = report["pareto_cutoff"]
    annotations = (
        build_marks(
            cutoff, "pareto", "cutoff", x="point_share", y="cum_share", label="label"
        ),
        build_marks(single_row, "pareto", "stations", x=lit(settings.busiest_share)),
        build_marks(
            single_row, "pareto", "inspections", y=lit(1 - settings.busiest_share)
        ),
        build_marks(summary, "histogram", "mean", x="mean_rate", label="mean_label"),
        build_marks(
            summary, "histogram", "median", x="median_rate", label="median_label"
        ),
        build_marks(summary, "scatter", "mean", y="mean_rate"),
        build_marks(
            stations, "scatter", col("label"), x="n", y="fail_rate", label="label"
        ),
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), annotations)


def publish_report(
    records: DataFrame,
    labels: DataFrame,
    output_dir: str,
    settings: ReportSettings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Overwrite all ``REPORT_TABLES`` under ``output_dir`` and return the written tables.

    ``records`` must be cleaned, typed records with ``src_order``, from a table or an export.
    """
    spark = records.sparkSession
    published: dict[str, DataFrame] = {}

    def publish(**builders: Callable[[], DataFrame]) -> None:
        written = parallel_map(
            spark,
            lambda name: replace_table(builders[name](), f"{output_dir}/{name}"),
            builders,
        )
        published.update(zip(builders, written, strict=True))

    def publish_from_rate_counts() -> None:
        group_cols = ("station_code", "station_name", "category")
        rate_counts = materialise(rates_by(with_rate_counts(records), *group_cols))
        publish(
            station_volume=lambda: station_volume(rate_counts),
            category_share=lambda: category_share(rate_counts, labels, settings),
            pareto_curve=lambda: station_curve(rate_counts),
            station_rates=lambda: station_rates(rate_counts, settings),
            category_rates=lambda: category_rates(rate_counts, settings),
        )
        curve = published["pareto_curve"]
        rates = published["station_rates"]
        publish(
            pareto_cutoff=lambda: concentration.pareto_cutoff(
                curve, settings.busiest_share
            ),
            gini=lambda: concentration.gini(curve),
            rate_summary=lambda: with_rate_labels(rate_summary(rates), settings),
            rate_histogram=lambda: rate_histogram(rates, settings),
            extremes=lambda: get_extreme_stations(rates, rate_counts, settings),
        )
        publish(annotations=lambda: build_chart_annotations(published, settings))

    def publish_from_records() -> None:
        publish(
            preview=lambda: top_k(
                records, settings.n_preview_rows, "row_no", ["src_order"]
            ),
            profile=lambda: profile(records.select(*RECORD_SCHEMA.names)),
        )

    with staging_area(spark):
        run_concurrently(spark, publish_from_rate_counts, publish_from_records)
    return published


def get_headline_metrics(report: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with the key metrics of a published report."""

    def first_by_fail_rate(
        table: str, column: str, order: Callable[..., list[Column]]
    ) -> Column:
        rates = report[table].dropna(subset="fail_rate")
        return (
            rates.orderBy(*order("fail_rate", column)).limit(1).select(column).scalar()
        )

    return report["gini"].select(
        col("n").alias("n_records"),
        col("n_holders").alias("n_stations"),
        report["pareto_cutoff"]
        .select("cum_share")
        .scalar()
        .alias("busiest_fifth_share"),
        "gini",
        report["rate_summary"].select("mean_rate").scalar().alias("mean_rate"),
        report["rate_summary"].select("median_rate").scalar().alias("median_rate"),
        first_by_fail_rate("station_rates", "station_code", largest_first).alias(
            "strictest_station"
        ),
        first_by_fail_rate("station_rates", "station_code", smallest_first).alias(
            "most_lenient_station"
        ),
        first_by_fail_rate("category_rates", "category", largest_first).alias(
            "worst_category"
        ),
    )
