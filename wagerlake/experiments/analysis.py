"""Statistical test selection and result reporting for experiments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.scratch import materialise
from wagerlake.experiments import metrics
from wagerlake.experiments.metrics import ARMS, METRICS, primary_observations
from wagerlake.experiments.nonparametric import bootstrap_median_ci, mann_whitney
from wagerlake.experiments.parametric import (
    ALPHA,
    TEST_KEY,
    arm_statistics,
    relative_lift,
    with_mean_test,
)
from wagerlake.functions.rounding import rounded
from wagerlake.sources.sportsbook import Sportsbook

# Supported test types and their display names in reports.
TEST_LABELS = {
    "proportion": "two-proportion z-test",
    "continuous": "Welch's t-test",
    "nonparametric": "Mann-Whitney U",
}

EMPTY_ARM_REASON = "an arm has no users"
NO_VARIANCE_REASON = "an arm has a single user, or neither arm varies"


def _run_tests(observations: DataFrame, alpha: float, test_type: str) -> DataFrame:
    join_keys = list(TEST_KEY)
    if test_type == "nonparametric":
        observations = materialise(observations)
        rank_results = mann_whitney(observations, alpha).drop(
            "control_n", "treatment_n"
        )
        return (
            arm_statistics(observations)
            .join(rank_results, join_keys, "left")
            .join(bootstrap_median_ci(observations, alpha), join_keys, "left")
            .withColumn("test_type", F.lit(TEST_LABELS[test_type]))
        )
    is_proportion = (
        F.col("is_binary") if test_type == "auto" else F.lit(test_type == "proportion")
    )
    label = F.when(is_proportion, TEST_LABELS["proportion"]).otherwise(
        TEST_LABELS["continuous"]
    )
    results = with_mean_test(arm_statistics(observations), is_proportion, alpha)
    return results.withColumn("test_type", label)


def analyse(
    observations: DataFrame, alpha: float = ALPHA, test_type: str = "auto"
) -> DataFrame:
    """Test every experiment and metric in ``observations``, and round the results for reporting.

    ``auto`` uses the proportion test when all values are 0 or 1, and Welch's t-test otherwise.
    ``nonparametric`` uses the Mann-Whitney test with a bootstrap interval for the medians. A
    group that cannot be tested gets nulls and an ``error`` without affecting the others. Users
    with a null value count towards the reported arm sizes but are excluded from the test.
    """
    if test_type != "auto" and test_type not in TEST_LABELS:
        raise ValueError(
            f"Unknown test type {test_type!r}; choose auto, {', '.join(TEST_LABELS)}"
        )
    error = F.when(F.least("control_n", "treatment_n") == 0, EMPTY_ARM_REASON).when(
        F.isnull("statistic"), NO_VARIANCE_REASON
    )

    def null_on_error(name: str, decimals: int | None = None) -> Column:
        value = (
            F.col(name) if decimals is None else rounded(name, decimals, half_even=True)
        )
        return F.when(F.isnull("error"), value).alias(name)

    return (
        _run_tests(observations, alpha, test_type)
        .withColumns({"error": error, "relative_lift": relative_lift()})
        .select(
            *TEST_KEY,
            null_on_error("test_type"),
            *(F.zeroifnull(f"{arm}_users").alias(f"{arm}_n") for arm in ARMS),
            *(null_on_error(f"{arm}_mean", 4) for arm in ARMS),
            null_on_error("relative_lift", 2),
            *(
                null_on_error(name, 4)
                for name in ("statistic", "p_value", "ci_lower", "ci_upper")
            ),
            F.lit(100 - 100 * alpha).alias("confidence_level"),
            "is_significant",
            "error",
        )
    )


def analyse_experiments(
    book: Sportsbook,
    status: str | None = None,
    alpha: float = ALPHA,
    test_type: str = "auto",
) -> DataFrame:
    """Run ``analyse`` on each experiment's primary metric, optionally filtering by ``status``.

    Return one row per experiment, with ``failed`` set if it could not be tested.
    """
    experiments = (
        book.experiments.where(F.col("status") == status)
        if status
        else book.experiments
    )
    results = analyse(primary_observations(book, experiments), alpha, test_type)
    return _join_experiment_results(experiments, results)


def analyse_all_metrics(
    book: Sportsbook, alpha: float = ALPHA, test_type: str = "auto"
) -> DataFrame:
    """Like ``analyse_experiments``, but return a row per experiment for each of the four metrics."""
    experiment_metrics = book.experiments.withColumn(
        "metric", F.explode(F.lit(list(METRICS)))
    )
    return _join_experiment_results(
        experiment_metrics, analyse(metrics.observations(book), alpha, test_type)
    )


def _join_experiment_results(experiments: DataFrame, results: DataFrame) -> DataFrame:
    """Left join experiments to their results per ``metric``, with an ``error`` if there is none."""
    error = (
        F.when(
            ~F.col("metric").isin(*METRICS),
            F.concat(F.lit("unknown metric: "), "metric"),
        )
        .when(F.isnull("control_n"), EMPTY_ARM_REASON)
        .otherwise(F.col("error"))
    )
    return (
        experiments.selectExpr("experiment_id", "name AS experiment_name", "metric")
        .join(results, list(TEST_KEY), "left")
        .select(
            "experiment_id", "experiment_name", *results.drop("experiment_id").columns
        )
        .withColumn("error", error)
        .withColumn("failed", F.isnotnull("error"))
        .fillna(0, ["control_n", "treatment_n"])
    )


def format_summary_table(results: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Format error-free results for display, using experiment ids if there is no name column."""
    label_col = (
        "experiment_name" if "experiment_name" in results.columns else "experiment_id"
    )

    def format_decimal(name: str) -> Column:
        return F.call_function("format_number", F.col(name), F.lit("0.0###"))

    interval = F.format_string(
        "[%s, %s]", format_decimal("ci_lower"), format_decimal("ci_upper")
    )
    return results.where("error IS NULL").select(
        F.col(label_col).cast("string").alias("Experiment"),
        F.col("metric").alias("Metric"),
        F.col("test_type").alias("Test"),
        F.col("control_n").alias("Control n"),
        F.col("treatment_n").alias("Treatment n"),
        F.col("control_mean").alias("Control mean"),
        F.col("treatment_mean").alias("Treatment mean"),
        F.col("relative_lift").alias("Lift %"),
        F.col("p_value").alias("p-value"),
        interval.alias(f"CI {1 - alpha:.0%}"),
        F.when(F.col("is_significant"), "YES").otherwise("no").alias("Significant"),
    )
