"""Experiment registry queries and per-user metrics for statistical tests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension
from wagerlake.functions.betting import ggr_cents, is_accumulator, is_completed_deposit
from wagerlake.functions.money import money_sum
from wagerlake.sources.sportsbook import Sportsbook

ARMS = ("control", "treatment")

METRICS = ("first_deposit_rate", "bet_count", "ggr", "accumulator_bet_rate")
CONVERSION_METRICS = ("first_deposit_rate", "accumulator_bet_rate")
AMOUNT_METRICS = ("bet_count", "ggr")


def filter_experiment(book: Sportsbook, experiment_id: int | None) -> Sportsbook:
    """Filter the sportsbook to one experiment and its assignments; ``None`` keeps all of them."""
    if experiment_id is None:
        return book
    tables = ("experiments", "experiment_assignments")
    id_col = F.col("experiment_id")
    return book.replacing(
        **{n: book.table(n).where(id_col == experiment_id) for n in tables}
    )


def list_experiments(book: Sportsbook) -> DataFrame:
    """Return every experiment with its assignment count across all variants."""
    assignment_counts = book.experiment_assignments.groupBy("experiment_id").count()
    return book.experiments.join(assignment_counts, "experiment_id", "left").select(
        "experiment_id",
        "name",
        "metric",
        "status",
        "start_ts",
        "end_ts",
        "min_sample_size",
        F.zeroifnull("count").alias("total_assignments"),
    )


def variant_sizes(book: Sportsbook) -> DataFrame:
    """Return the user count and share per experiment and variant, including unexpected variants."""
    return (
        book.experiment_assignments.groupBy("experiment_id", "variant")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "share", F.col("n") / F.sum("n").over(Window.partitionBy("experiment_id"))
        )
    )


def exposures(book: Sportsbook) -> DataFrame:
    """Return assignments to known experiments with the experiment's metric, end time and status."""
    experiments = book.experiments.selectExpr(
        "experiment_id", "metric", "end_ts", "status AS experiment_status"
    )
    return join_dimension(book.experiment_assignments, experiments, "experiment_id")


def arm_exposures(book: Sportsbook) -> DataFrame:
    """Return ``exposures`` filtered to the control and treatment arms."""
    return exposures(book).where(F.col("variant").isin(*ARMS))


def is_in_exposure_window(ts_column: str) -> Column:
    """Check whether a timestamp is between assignment and experiment end (if any), inclusive."""
    return F.expr(
        f"{ts_column} >= assigned_ts AND ({ts_column} <= end_ts OR end_ts IS NULL)"
    )


def _with_metrics(
    book: Sportsbook, assignments: DataFrame, metrics: Sequence[str], exposed_only: bool
) -> DataFrame:
    """Add a column per metric, reading only the fact tables that the metrics need."""
    deposit_aggs = {"first_deposit_rate": F.max(F.lit(1))}
    bet_aggs = {
        "bet_count": F.count("*"),
        "ggr": money_sum(ggr_cents()),
        "accumulator_bet_rate": F.max(is_accumulator().cast("int")),
    }

    def join_metrics(
        df: DataFrame, facts: DataFrame, ts_column: str, aggs: dict
    ) -> DataFrame:
        selected_aggs = [
            aggs[metric].alias(metric) for metric in metrics if metric in aggs
        ]
        if not exposed_only:
            return df.join(
                facts.groupBy("user_id").agg(*selected_aggs), "user_id", "left"
            )
        windows = assignments.select("id", "user_id", "assigned_ts", "end_ts")
        exposed = join_dimension(facts, windows, "user_id").where(
            is_in_exposure_window(ts_column)
        )
        return df.join(exposed.groupBy("id").agg(*selected_aggs), "id", "left")

    df = assignments
    if deposit_aggs.keys() & metrics:
        deposits = book.wallet_transactions.where(is_completed_deposit())
        df = join_metrics(
            df, deposits.select("user_id", "created_ts"), "created_ts", deposit_aggs
        )
    if bet_aggs.keys() & metrics:
        bets = book.bets.drop("bet_id", "potential_payout", "settled_ts", "currency")
        df = join_metrics(df, bets, "placed_ts", bet_aggs)
    return df.withColumns({metric: F.zeroifnull(metric) for metric in metrics})


def user_metrics(
    book: Sportsbook, metrics: Sequence[str] = METRICS, exposed_only: bool = False
) -> DataFrame:
    """Return one row per assignment with a column per metric, set to 0 for inactive users.

    Metrics cover the user's full history, including pre-assignment activity, unless
    ``exposed_only`` limits them to the exposure window. Raises ``ValueError`` for an unknown
    metric.
    """
    if unknown := [metric for metric in metrics if metric not in METRICS]:
        raise ValueError(
            f"Unknown metric {unknown[0]!r}; choose from {', '.join(METRICS)}"
        )
    assignments = exposures(book) if exposed_only else book.experiment_assignments
    metrics_df = _with_metrics(book, assignments, metrics, exposed_only)
    return metrics_df.select("experiment_id", "user_id", "variant", *metrics)


def observations(
    book: Sportsbook, metrics: Sequence[str] = METRICS, exposed_only: bool = False
) -> DataFrame:
    """Unpivot ``user_metrics`` to one row per assignment and ``metric`` for statistical tests."""
    return user_metrics(book, metrics, exposed_only).unpivot(
        ["experiment_id", "user_id", "variant"], list(metrics), "metric", "metric_value"
    )


def primary_observations(
    book: Sportsbook, experiments: DataFrame, exposed_only: bool = False
) -> DataFrame:
    """Return observations of each experiment's primary metric; unknown metrics get null values."""
    value = F.coalesce(
        *(F.when(F.col("metric") == metric, F.col(metric)) for metric in METRICS)
    )
    assignments = exposures(book.replacing(experiments=experiments))
    return _with_metrics(book, assignments, METRICS, exposed_only).select(
        "experiment_id", "user_id", "variant", "metric", value.alias("metric_value")
    )
