"""Retention cohorts and monthly churn."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.functions.periods import Period, month_label, month_of
from wagerlake.functions.rounding import rounded_percent
from wagerlake.operators.engagement import active_days
from wagerlake.sources.sportsbook import Sportsbook

RETENTION_DAYS = (1, 7, 30)


def aggregate_cohort_retention(player_activity: DataFrame, period: Period) -> DataFrame:
    """Compute retention per cohort from ``active_days`` rows whose first day is in ``period``."""

    def count_retained(days: int) -> Column:
        return F.count_if(F.array_contains("days", F.date_add("cohort_date", days)))

    cohorts = (
        player_activity.where("user_id IS NOT NULL")
        .withColumn("cohort_date", F.col("days")[0])
        .where(period.covers("cohort_date"))
        .groupBy("cohort_date")
        .agg(
            F.count("*").alias("cohort_size"),
            *(
                count_retained(days).alias(f"retained_d{days}")
                for days in RETENTION_DAYS
            ),
        )
    )
    return cohorts.withColumns(
        {
            f"d{days}_retention_pct": rounded_percent(
                f"retained_d{days}", "cohort_size", 1
            )
            for days in RETENTION_DAYS
        }
    )


def retention_cohorts(
    book: Sportsbook, period: Period, first_ever: bool = False
) -> DataFrame:
    """Count the players in each daily cohort who bet again exactly 1, 7 and 30 days later.

    A player's cohort is their first active day within ``period``, which covers whole days, even
    if they bet earlier. ``first_ever`` excludes players with earlier bets. Activity after the
    period still counts towards retention, and cohorts too recent to measure report 0.
    """
    observation_period = (Period(end=period.end) if first_ever else period).extended(
        max(RETENTION_DAYS)
    )
    return aggregate_cohort_retention(active_days(book, observation_period), period)


def _active_months(bets: DataFrame) -> DataFrame:
    """Collect each user's active ``months``. The array has at most one entry per calendar month."""
    return bets.groupBy("user_id").agg(
        F.collect_set(month_of("placed_ts")).alias("months")
    )


def _churn_report(monthly_counts: DataFrame) -> DataFrame:
    return monthly_counts.select(
        month_label("month").alias("yr_month"),
        "active_players",
        "prev_month_active",
        "churned_players",
        rounded_percent("churned_players", "prev_month_active", 1).alias(
            "churn_rate_pct"
        ),
    )


def monthly_churn(book: Sportsbook) -> DataFrame:
    """Count retained players per month, grouping all churn into one row with a null month.

    Non-null months always show zero churn. The null row counts everyone who ever bet, since every
    player has a last active month. For a churn rate per month, use ``monthly_churn_by_lapse``.
    """

    def get_retained_month(month: Column) -> Column:
        next_month = F.add_months(month, 1)
        return F.when(
            F.isnotnull("user_id") & F.array_contains("months", next_month), next_month
        )

    retained_months = F.array_distinct(F.transform("months", get_retained_month))
    return _churn_report(
        _active_months(book.bets)
        .select("user_id", F.explode(retained_months).alias("month"))
        .groupBy("month")
        .agg(F.count("user_id").alias("prev_month_active"))
        .withColumn(
            "churned_players", F.expr("IF(month IS NULL, prev_month_active, 0)")
        )
        .withColumn("active_players", F.expr("prev_month_active - churned_players"))
    )


def monthly_churn_by_lapse(book: Sportsbook) -> DataFrame:
    """Compute monthly churn as the share of the previous month's players who placed no bet."""
    next_months = F.transform("months", lambda month: F.add_months(month, 1))
    is_active = F.array_contains("months", F.col("month"))
    was_active = F.array_contains("months", F.add_months("month", -1))
    monthly_counts = (
        _active_months(book.bets.where("user_id IS NOT NULL"))
        .withColumn("month", F.explode(F.array_union("months", next_months)))
        .groupBy("month")
        .agg(
            F.count_if(is_active).alias("active_players"),
            F.count_if(was_active).alias("prev_month_active"),
            F.count_if(was_active & ~is_active).alias("churned_players"),
        )
    )
    # The unpartitioned window has only one row per month. The last month is outside the data range.
    monthly_counts = monthly_counts.withColumn(
        "unobserved", F.max("month").over(Window.partitionBy())
    )
    return _churn_report(
        monthly_counts.where("prev_month_active > 0 AND month < unobserved")
    )
