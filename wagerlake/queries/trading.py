"""Trading reports on sports, markets and odds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.functions.periods import Period
from wagerlake.operators import markets, sketches, sports
from wagerlake.queries.dates import H1_2024, ReportDates
from wagerlake.sources.sportsbook import Sportsbook


def bet_volume_by_sport(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return daily legs, bettors and stakes by sport and bet type, before the run date."""
    book = Sportsbook.from_parquet(spark, data_dir)
    volume_df = sports.bet_volume_by_sport(book, dates.before_run_date)
    return volume_df.orderBy(F.desc("bet_date"), F.desc("total_stakes"))


def sport_performance(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return stakes, GGR and hold by sport over the last 30 days."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return sports.sport_performance(book, dates.exported_at).orderBy(F.desc("ggr"))


def top_competitions(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return the top 20 competitions by stakes over the last 30 days."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return sports.top_competitions(book, dates.exported_at)


def live_prematch_split(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return stakes over the last 30 days, split by whether the match is currently live."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return sports.live_prematch_split(book, dates.exported_at)


def in_play_by_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of legs placed after the event started, by month and sport."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return sports.in_play_by_start_time(book).orderBy("yr_month", "sport")


def sport_ggr_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly stakes and GGR to sports so they reconcile with overall totals."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return sports.sport_ggr_allocated(book).orderBy("yr_month", "currency", "sport")


def market_ggr_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly stakes and GGR to market types so they reconcile with overall totals."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return markets.market_ggr_allocated(book).orderBy(
        "yr_month", "currency", "market_type"
    )


def theoretical_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean implied probability by market type."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return markets.theoretical_margin(book).orderBy(F.desc("theoretical_margin_pct"))


def market_hold(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return hold and win rate by market type since the start of the date range."""
    book = Sportsbook.from_parquet(spark, data_dir)
    hold_df = markets.market_hold(book, Period.since(dates.first_day))
    return hold_df.orderBy(F.desc("total_staked"))


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare implied and actual win rates by odds bracket, in ascending order of odds."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return markets.odds_calibration(book)


def hold_vs_overround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market type's overround with its actual hold on single bets."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return markets.hold_vs_overround(book).orderBy("market_type")


def open_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the potential payout of open bets by unsettled selection and currency."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return markets.open_liability(book)


def approx_stake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate stake percentiles by month, currency and bet type."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return sketches.stake_quantiles(book)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of bettors shared by each pair of competitions."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return sketches.audience_overlap(book)
