"""Station and inspector strictness, adjusted for the mix of vehicles inspected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when

from lanebook.operators import rates
from lanebook.plans.records import with_rate_counts


def adjust_for_vehicle_mix(records: DataFrame) -> DataFrame:
    """Compute each station's observed-to-expected failure ratio, stratified by category and year."""
    strata = ["category", "first_reg_year"]
    stations = rates.expected_failures(
        _get_ratable_records(records), "station_code", strata
    )
    strictness = try_divide("n_failed", "expected").alias("strictness")
    return stations.select("station_code", "n", "n_failed", "expected", strictness)


def adjust_for_models(records: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit each station's multiplicative effect on failure risk, controlling for make and model."""
    fitted = rates.fit_effects(
        _get_ratable_records(records), "station_code", ["make", "model"], iterations
    )
    return fitted.select(
        "station_code", "n", "n_failed", col("effect").alias("strictness")
    )


def inspector_outliers(records: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Classify inspectors as strict, lenient or usual by z-score against same-station peers."""
    rate_counts = _get_ratable_records(records.dropna(subset="employee_id"))
    compared = rates.compare_with_peers(rate_counts, "station_code", "employee_id")
    z = col("z")
    verdict = (
        when(z > z_threshold, "strict")
        .when(z < -z_threshold, "lenient")
        .otherwise("usual")
    )
    return compared.drop("n_judged", "n_failed").withColumn("verdict", verdict)


def _get_ratable_records(records: DataFrame) -> DataFrame:
    return with_rate_counts(records.dropna(subset=["station_code", "decision"]))
