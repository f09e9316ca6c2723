"""Experiment effect analyses: CUPED-adjusted lift, daily cumulative results and segment effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension, union_all
from wagerlake.experiments.metrics import (
    ARMS,
    arm_exposures,
    observations,
    is_in_exposure_window,
)
from wagerlake.experiments.parametric import pooled_z, proportion_test
from wagerlake.functions.betting import is_completed_deposit
from wagerlake.functions.money import to_cents
from wagerlake.functions.periods import day_of
from wagerlake.sources.sportsbook import Sportsbook

# Lookback window before assignment. Stakes in this window are the CUPED covariate.
PRE_PERIOD_DAYS = 28

_ASSIGNEE_KEY = ("experiment_id", "variant", "id")


def is_in_pre_period(ts_column: str) -> Column:
    """Check whether a timestamp falls in the pre-period, which excludes the assignment time."""
    start = f"assigned_ts - INTERVAL {PRE_PERIOD_DAYS} DAYS"
    return F.expr(f"{ts_column} >= {start} AND {ts_column} < assigned_ts")


def _stakes_around_exposure(book: Sportsbook) -> DataFrame:
    """Sum each assignee's stakes in the pre-period (``x``) and the exposure window (``y``)."""
    assignees = arm_exposures(book)
    bets = book.bets.select(
        "user_id", "placed_ts", to_cents("stake").alias("stake_cents")
    )
    filters = {
        "x": is_in_pre_period("placed_ts"),
        "y": is_in_exposure_window("placed_ts"),
    }
    stakes = (
        join_dimension(bets, assignees, "user_id")
        .where(filters["x"] | filters["y"])
        .withColumns(
            {name: F.when(cond, F.col("stake_cents")) for name, cond in filters.items()}
        )
    )
    return (
        union_all([stakes, assignees])
        .groupBy(*_ASSIGNEE_KEY)
        .agg(*((F.zeroifnull(F.sum(name)) / 100).alias(name) for name in filters))
    )


def exposed_adjusted_lift(book: Sportsbook) -> DataFrame:
    """Estimate each experiment's raw and adjusted effect on stakes in the exposure window.

    The adjustment is CUPED (Deng et al., 2013): subtracting ``theta`` times the pre-period stakes
    from the outcome removes pre-existing variance between players. Experiments with fewer than
    two users in either arm are excluded.
    """
    moments = {
        "n": "count(*)",
        "mean_x": "avg(x)",
        "mean_y": "avg(y)",
        "var_x": "var_samp(x)",
        "var_y": "var_samp(y)",
        "cov": "covar_samp(x, y)",
    }
    arm_stats = (
        _stakes_around_exposure(book)
        .groupBy("experiment_id")
        .agg(
            F.expr("IF(min(x) = max(x), 0, regr_slope(y, x))").alias("theta"),
            *(
                F.expr(f"{agg_expr} FILTER (WHERE variant = '{arm}')").alias(
                    f"{arm}_{name}"
                )
                for name, agg_expr in moments.items()
                for arm in ARMS
            ),
        )
        .where("control_n >= 2 AND treatment_n >= 2")
    )

    def build_effect_columns(prefix: str, theta: str) -> list[Column]:
        control, treatment = (
            F.expr(f"{arm}_mean_y - {theta} * {arm}_mean_x") for arm in ARMS
        )
        variance = sum(
            F.expr(
                f"({arm}_var_y - {theta} * (2 * {arm}_cov - {theta} * {arm}_var_x)) / {arm}_n"
            )
            for arm in ARMS
        )
        return [
            (treatment - control).alias(f"{prefix}_difference"),
            F.sqrt(F.greatest(variance, F.lit(0.0))).alias(f"{prefix}_se"),
        ]

    return arm_stats.select(
        "experiment_id",
        "control_n",
        "treatment_n",
        "theta",
        *build_effect_columns("raw", "0"),
        *build_effect_columns("adjusted", "theta"),
    )


def daily_trajectory(book: Sportsbook) -> DataFrame:
    """Return cumulative results per experiment for each day with an assignment or a conversion.

    A conversion is a user's first completed deposit in the exposure window.
    """
    assignees = arm_exposures(book)
    deposits = book.wallet_transactions.where(is_completed_deposit())
    conversions = (
        join_dimension(deposits.select("user_id", "created_ts"), assignees, "user_id")
        .where(is_in_exposure_window("created_ts"))
        .groupBy(*_ASSIGNEE_KEY)
        .agg(
            F.min(day_of("created_ts")).alias("as_of"),
            F.lit("converted").alias("counter"),
        )
    )
    enrolments = assignees.withColumns(
        {"as_of": day_of("assigned_ts"), "counter": F.lit("n")}
    )
    counters = {
        f"{arm}_{counter}": F.expr(
            f"count_if(variant = '{arm}' AND counter = '{counter}')"
        )
        for counter in ("n", "converted")
        for arm in ARMS
    }
    cumulative_window = Window.partitionBy("experiment_id").orderBy("as_of")
    return (
        union_all([enrolments, conversions])
        .groupBy("experiment_id", "as_of")
        .agg(*(count.alias(name) for name, count in counters.items()))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in counters})
        .withColumns(
            {
                f"{arm}_mean": F.try_divide(f"{arm}_converted", f"{arm}_n")
                for arm in ARMS
            }
        )
        .join(book.experiments, "experiment_id")
        .select(
            "experiment_id",
            "as_of",
            *counters,
            pooled_z().alias("statistic"),
            F.expr("least(control_n, treatment_n) >= min_sample_size").alias(
                "size_reached"
            ),
        )
    )


def segment_effects(
    book: Sportsbook,
    metric: str = "accumulator_bet_rate",
    segment: str = "country_code",
) -> DataFrame:
    """Run a proportion test on a conversion metric, segmented by a column of ``users``.

    Multiple comparisons inflate false positives, so each segment gets a ``q_value`` that controls
    the experiment's false discovery rate (Benjamini and Hochberg, 1995).
    """
    segmented = observations(book, [metric]).join(
        book.users.select("user_id", segment), "user_id"
    )
    window = Window.partitionBy("experiment_id")
    scaled_p_value = F.col("p_value") / F.cume_dist().over(window.orderBy("p_value"))
    return (
        proportion_test(segmented, by=["experiment_id", segment])
        .withColumn("scaled", scaled_p_value)
        .select(
            "experiment_id",
            segment,
            "control_n",
            "treatment_n",
            *(F.col(f"{arm}_mean").alias(f"{arm}_rate") for arm in ARMS),
            "statistic",
            "p_value",
            F.min("scaled").over(window.orderBy(F.desc("p_value"))).alias("q_value"),
        )
    )
