"""Reports on player acquisition, engagement and churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.functions.periods import Period, month_start
from wagerlake.operators import (
    acquisition,
    engagement,
    linked_accounts,
    players,
    retention,
    segments,
    sketches,
)
from wagerlake.queries.dates import H1_2024, ReportDates
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse


def player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bet counts and stakes per player and day."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return engagement.player_activity(book)


def dap_report(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Count distinct players per day through the run date, oldest first."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return engagement.daily_active_players(book, dates.through_run_date).orderBy(
        "activity_date"
    )


def daily_active_players(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Count distinct players per day before the run date, latest first."""
    book = Sportsbook.from_parquet(spark, data_dir)
    counts = engagement.daily_active_players(book, dates.before_run_date)
    return counts.withColumnRenamed("dap", "daily_active_players").orderBy(
        F.desc("activity_date")
    )


def weekly_active_players(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Count distinct players per ISO week, before the run date."""
    book = Sportsbook.from_parquet(spark, data_dir)
    counts = engagement.weekly_active_players(book, dates.before_run_date)
    return counts.orderBy(F.desc("iso_year_week"))


def monthly_active_players(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Count distinct players per month, before the run date."""
    book = Sportsbook.from_parquet(spark, data_dir)
    counts = engagement.monthly_active_players(book, dates.before_run_date)
    return counts.orderBy(F.desc("year_month"))


def rolling_active_players(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Count daily, trailing-week and trailing-month active players for each day in the period."""
    book = Sportsbook.from_parquet(spark, data_dir)
    counts = engagement.rolling_active_players(book, dates.first_day, dates.run_date)
    return counts.orderBy("activity_date")


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per day, week and month from stored daily sketches."""
    book = Sportsbook.from_parquet(spark, data_dir)
    daily_sketches = sketches.daily_player_sketches(book)
    stored_sketches = Warehouse.temporary(spark).store(
        "daily_player_sketches", daily_sketches
    )
    return sketches.active_players_from_sketches(stored_sketches)


def retention_cohorts(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return day 1, 7 and 30 retention by first bet date, from the period's second month on."""
    book = Sportsbook.from_parquet(spark, data_dir)
    period = Period.days(month_start(dates.first_day, 1), dates.run_date)
    return retention.retention_cohorts(book, period).orderBy("cohort_date")


def retention_first_ever(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return retention of players whose first-ever bet is in the period's second month or later."""
    book = Sportsbook.from_parquet(spark, data_dir)
    period = Period.since(month_start(dates.first_day, 1))
    column_renames = {"cohort_size": "day_0"}
    for days in retention.RETENTION_DAYS:
        column_renames[f"retained_d{days}"] = f"retained_day_{days}"
        column_renames[f"d{days}_retention_pct"] = f"day_{days}_retention_pct"
    cohorts = retention.retention_cohorts(book, period, first_ever=True)
    return cohorts.withColumnsRenamed(column_renames).orderBy("cohort_date")


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning players per month, with all churn aggregated into one row."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return retention.monthly_churn(book).orderBy(F.desc("yr_month"))


def monthly_churn_by_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's players who did not bet in the following month."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return retention.monthly_churn_by_lapse(book).orderBy(F.desc("yr_month"))


def acquisition_funnel(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Count users registered on each day of the period, and how many ever deposited or bet."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return acquisition.acquisition_funnel(book, dates.through_run_date).orderBy(
        "reg_date"
    )


def funnel_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquisition funnel over the full history."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return acquisition.acquisition_funnel(book).orderBy("reg_date")


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered funnel (registration, deposit, bet) per month and country.

    Includes the median time between steps.
    """
    book = Sportsbook.from_parquet(spark, data_dir)
    return acquisition.ordered_funnel(book).orderBy("reg_month", "country_code")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's recency, frequency and stake quintiles."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return segments.rfm_scores(book)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM scores based on approximate quantiles. Tied values get the same score."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return sketches.approximate_rfm_scores(book)


def rfm_segments(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return the RFM scores and marketing segment of each player active in the last 90 days."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return segments.rfm_segments(book, dates.exported_at)


def rfm_segment_summary(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Summarise the size, betting behaviour and share of stakes of each 90-day segment."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return segments.rfm_segment_summary(book, dates.exported_at).orderBy(
        F.desc("total_spend")
    )


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return player segment transitions from the previous quarter to the run date's quarter."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return segments.rfm_segment_migration(book, dates.quarter(-1), dates.quarter())


def player_profile_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise every account's profile: activity, revenue, payments and favourite sport."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return Warehouse.temporary(spark).store(
        "mart_player_profile", players.player_profiles(book)
    )


def player_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each wallet's running balance from payments, stakes and payouts."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return players.player_daily_balance(book)


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that repeatedly place the same bets in the same minute."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return linked_accounts.linked_account_groups(book)
