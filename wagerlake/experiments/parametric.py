"""Difference-in-means tests that run on multiple experiments at once.

Each test takes observations with ``experiment_id``, ``metric``, ``variant`` and ``metric_value``
and returns one row per experiment and metric. All differences are treatment minus control. Only
counts, means and variances are needed, so observations are aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.experiments.metrics import ARMS
from wagerlake.functions import distributions

TEST_KEY = ("experiment_id", "metric")
ALPHA = 0.05

HAS_BOTH_ARMS = "control_n > 0 AND treatment_n > 0"
ARM_COLUMNS = ("control_n", "treatment_n", "control_mean", "treatment_mean")


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Keep control and treatment observations with a non-null metric value."""
    return observations.where(
        F.col("variant").isin(*ARMS) & F.isnotnull("metric_value")
    )


def arm_statistics(observations: DataFrame, by: Sequence[str] = TEST_KEY) -> DataFrame:
    """Compute summary statistics for both arms, pivoted to one row per group.

    For each arm, ``users`` counts all rows, while ``n``, ``mean`` and sample ``variance`` cover
    only non-null values. ``is_binary`` indicates whether all values in both arms are 0 or 1.
    """
    per_arm = (
        observations.where(F.col("variant").isin(*ARMS))
        .withColumn("number", F.col("metric_value").cast("double"))
        .groupBy(*by, "variant")
        .agg(
            F.count("*").alias("users"),
            F.count("number").alias("n"),
            F.expr("try_divide(double(sum(metric_value)), count(number))").alias(
                "mean"
            ),
            # Force zero variance for a constant arm, regardless of floating-point error.
            F.expr("IF(min(number) = max(number), 0, 1) * var_samp(number)").alias(
                "variance"
            ),
            F.expr("bool_and(number IN (0, 1))").alias("is_binary"),
        )
    )
    pivot_columns = (
        F.expr(f"max({statistic}) FILTER (WHERE variant = '{arm}')").alias(
            f"{arm}_{statistic}"
        )
        for statistic in ("users", "n", "mean", "variance")
        for arm in ARMS
    )
    return (
        per_arm.groupBy(*by)
        .agg(*pivot_columns, F.bool_and("is_binary").alias("is_binary"))
        .fillna(0, ["control_n", "treatment_n"])
    )


def relative_lift() -> Column:
    """Return the difference in means as a percentage of the control mean (0 if that mean is 0)."""
    return F.expr(
        "IF(control_mean = 0, 0, 100 * (treatment_mean - control_mean) / control_mean)"
    )


def pooled_z() -> Column:
    """Compute the two-proportion z statistic from ``ARM_COLUMNS``; 0 if pooled variance is 0."""
    pooled = "(control_n * control_mean + treatment_n * treatment_mean) / (control_n + treatment_n)"
    pooled_se = f"sqrt({pooled} * (1 - {pooled}) * (1 / control_n + 1 / treatment_n))"
    z = f"zeroifnull(try_divide(treatment_mean - control_mean, nanvl({pooled_se}, 0D)))"
    return F.expr(f"IF({HAS_BOTH_ARMS}, {z}, NULL)")


def _with_test_result(
    stats: DataFrame, p_value: Column, margin: Column, alpha: float
) -> DataFrame:
    return (
        stats.withColumns({"p_value": p_value, "margin": margin})
        .withColumns(
            {
                "is_significant": F.col("p_value") < alpha,
                "ci_lower": F.expr("treatment_mean - control_mean - margin"),
                "ci_upper": F.expr("treatment_mean - control_mean + margin"),
            }
        )
        .drop("margin")
    )


def with_mean_test(
    arm_stats: DataFrame, is_proportion: Column, alpha: float
) -> DataFrame:
    """Add test results to each row of ``arm_statistics``, or nulls where the test is undefined.

    Rows where ``is_proportion`` is true use the two-proportion z-test, with the pooled standard
    error for the statistic and the unpooled one for the confidence interval. All other rows use
    Welch's t-test.
    """
    control, treatment = (F.try_divide(f"{arm}_variance", f"{arm}_n") for arm in ARMS)
    welch_se = F.sqrt(F.nullifzero(control + treatment))
    welch_t = F.expr("treatment_mean - control_mean") / welch_se
    dof = F.try_divide(
        (control + treatment) ** 2,
        F.try_divide(control**2, F.col("control_n") - 1)
        + F.try_divide(treatment**2, F.col("treatment_n") - 1),
    )
    unpooled_se = F.sqrt(
        sum(
            F.expr(f"try_divide({arm}_mean * (1 - {arm}_mean), {arm}_n)")
            for arm in ARMS
        )
    )

    def select_by_test(proportion_expr: Column, welch_expr: Column) -> Column:
        return F.when(is_proportion, proportion_expr).otherwise(welch_expr)

    statistic = F.col("statistic")
    return _with_test_result(
        arm_stats.withColumns(
            {"statistic": select_by_test(pooled_z(), welch_t), "df": dof}
        ),
        p_value=select_by_test(
            distributions.normal_p_value(statistic),
            distributions.student_p_value(statistic, F.col("df")),
        ),
        margin=select_by_test(
            distributions.normal_critical_value(alpha) * unpooled_se,
            distributions.student_critical_value(alpha, F.col("df")) * welch_se,
        ),
        alpha=alpha,
    )


def proportion_test(
    observations: DataFrame, alpha: float = ALPHA, by: Sequence[str] = TEST_KEY
) -> DataFrame:
    """Run a two-sided two-proportion z-test on each group that has both arms."""
    arm_stats = arm_statistics(observations, by).where(HAS_BOTH_ARMS)
    return with_mean_test(arm_stats, F.lit(True), alpha).select(
        *by,
        *ARM_COLUMNS,
        relative_lift().alias("relative_lift"),
        "statistic",
        "p_value",
        "is_significant",
        "ci_lower",
        "ci_upper",
    )


def welch_test(
    observations: DataFrame, alpha: float = ALPHA, by: Sequence[str] = TEST_KEY
) -> DataFrame:
    """Run Welch's two-sided t-test on each group that has both arms.

    The result is null if an arm has only one user or both arms have zero variance.
    """
    arm_stats = arm_statistics(observations, by).where(HAS_BOTH_ARMS)
    return with_mean_test(arm_stats, F.lit(False), alpha).select(
        *by,
        *ARM_COLUMNS,
        "statistic",
        "df",
        "p_value",
        "is_significant",
        "ci_lower",
        "ci_upper",
    )
