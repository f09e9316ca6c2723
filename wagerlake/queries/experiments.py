"""Reports on A/B tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.experiments import (
    analysis,
    effects,
    metrics,
    nonparametric,
    parametric,
    planning,
)
from wagerlake.functions.rounding import rounded
from wagerlake.plans.monitor import run_monitor
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse


def _round_to_four_places(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: rounded(name, 4, half_even=True) for name in columns})


def list_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every experiment with its number of assigned users."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return metrics.list_experiments(book).orderBy("experiment_id")


def variant_sizes(
    spark: SparkSession, data_dir: str, experiment_id: int | None = None
) -> DataFrame:
    """Count users per experiment and variant."""
    book = metrics.filter_experiment(
        Sportsbook.from_parquet(spark, data_dir), experiment_id
    )
    return metrics.variant_sizes(book).orderBy("experiment_id", "variant")


def experiment_user_metrics(
    spark: SparkSession, data_dir: str, experiment_id: int | None = None
) -> DataFrame:
    """Return all four metrics for each assigned user."""
    book = metrics.filter_experiment(
        Sportsbook.from_parquet(spark, data_dir), experiment_id
    )
    return metrics.user_metrics(book)


def experiment_exposed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all four metrics for each assigned user, limited to their exposure window."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return metrics.user_metrics(book, exposed_only=True)


def metric_first_deposit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each assigned user ever completed a deposit."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return metrics.observations(book, ["first_deposit_rate"])


def metric_bet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bets placed by each assigned user."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return metrics.observations(book, ["bet_count"])


def metric_ggr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GGR of each assigned user."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return metrics.observations(book, ["ggr"])


def metric_accumulator_bet_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each assigned user ever placed an accumulator."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return metrics.observations(book, ["accumulator_bet_rate"])


def ab_proportion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test on both conversion metrics for each experiment."""
    book = Sportsbook.from_parquet(spark, data_dir)
    results = parametric.proportion_test(
        metrics.observations(book, metrics.CONVERSION_METRICS)
    )
    return _round_to_four_places(results, "p_value")


def ab_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on bet count and GGR per user for each experiment."""
    book = Sportsbook.from_parquet(spark, data_dir)
    results = parametric.welch_test(metrics.observations(book, metrics.AMOUNT_METRICS))
    return _round_to_four_places(results, "p_value")


def ab_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on bet count and GGR per user for each experiment."""
    book = Sportsbook.from_parquet(spark, data_dir)
    results = nonparametric.mann_whitney(
        metrics.observations(book, metrics.AMOUNT_METRICS)
    )
    return _round_to_four_places(results, "p_value")


def ab_bootstrap_median_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each experiment's difference in median GGR per user."""
    book = Sportsbook.from_parquet(spark, data_dir)
    ggr = metrics.observations(book, ["ggr"])
    return nonparametric.bootstrap_median_ci(ggr, by=["experiment_id"])


def ab_analyse(
    spark: SparkSession, data_dir: str, experiment_id: int | None = None
) -> DataFrame:
    """Analyse all four metrics per experiment, choosing each test from the observed values."""
    book = metrics.filter_experiment(
        Sportsbook.from_parquet(spark, data_dir), experiment_id
    )
    return analysis.analyse_all_metrics(book)


def ab_summary_table(
    spark: SparkSession, data_dir: str, experiment_id: int | None = None
) -> DataFrame:
    """Return each testable experiment's result on its primary metric, formatted for display."""
    book = metrics.filter_experiment(
        Sportsbook.from_parquet(spark, data_dir), experiment_id
    )
    return analysis.format_summary_table(analysis.analyse_experiments(book))


def ab_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the experiment monitor, and return its result for each running experiment."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return run_monitor(book, Warehouse.temporary(spark)).results.drop(
        "confidence_level", "error"
    )


def ab_exposed_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's lift in post-exposure stakes, adjusted for pre-exposure stakes."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return effects.exposed_adjusted_lift(book).orderBy("experiment_id")


def ab_daily_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolment, deposits and the z statistic per experiment and day."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return effects.daily_trajectory(book)


def ab_segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's effect on accumulator uptake per country, with FDR q-values."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return _round_to_four_places(effects.segment_effects(book), "p_value", "q_value")


def sample_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size per arm needed to detect a lift in first-deposit rate, by country."""
    book = Sportsbook.from_parquet(spark, data_dir)
    decimal_cols = {
        name: F.col(name).cast("decimal(3,2)") for name in ("min_detectable", "power")
    }
    return planning.sample_size_plan(book).withColumns(decimal_cols)
