"""Revenue reports and KPI scorecards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.functions.periods import month_start
from wagerlake.operators import kpis, revenue
from wagerlake.queries.dates import H1_2024, ReportDates
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse


def settled_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled bets of known players, with GGR and the player's country and tier."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return revenue.settled_bets(book)


def daily_ggr(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return GGR and hold for known players by day and currency, through the run date."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return revenue.daily_ggr(book, dates.through_run_date).orderBy(
        "settlement_date", "currency"
    )


def daily_ggr_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GGR and hold for known players by day and currency, over the full history."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return revenue.daily_ggr(book).orderBy("settlement_date", "currency")


def ggr_daily_raw(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return daily GGR and hold before the run date, including bets from unknown players."""
    book = Sportsbook.from_parquet(spark, data_dir)
    daily_df = revenue.daily_ggr(book, dates.before_run_date, known_players_only=False)
    return daily_df.orderBy(F.desc("settlement_date"), "currency")


def monthly_arpu(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return monthly GGR per active player over the date range, for known players only."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return revenue.monthly_arpu(book, dates.through_run_date).orderBy(
        F.desc("yr_month")
    )


def monthly_arpu_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly GGR per active player over the full history, including unknown players."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return revenue.monthly_arpu(book, known_players_only=False).orderBy(
        F.desc("yr_month")
    )


def player_ltv(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return lifetime stakes and GGR for every account."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return revenue.player_ltv(book, dates.exported_at.date())


def ggr_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of monthly revenue and player counts by country, tier and bet type."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return revenue.ggr_cube(book)


def cohort_ltv_curve(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return cumulative GGR per account by registration cohort, from the month before the range."""
    book = Sportsbook.from_parquet(spark, data_dir)
    curve_df = revenue.cohort_ltv_curve(
        book, month_start(dates.first_day, -1), dates.run_date
    )
    return curve_df.orderBy("cohort_month", "age_months")


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player percentile's contribution to lifetime GGR."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return revenue.revenue_concentration(book).orderBy("value_percentile")


def scorecard(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return GGR, hold and average daily active players for the month up to the run date."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return kpis.scorecard(book, dates.run_date)


def scorecard_backfill(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return the scorecard metrics as of each day in the date range."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return kpis.scorecard_history(book, dates.first_day, dates.run_date).orderBy(
        "as_of"
    )


def kpi_vs_target(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Compare the ten KPIs over the date range with their targets in the stored catalogue."""
    book = Sportsbook.from_parquet(spark, data_dir)
    catalogue_df = Warehouse.temporary(spark).store(
        "kpi_catalogue", kpis.kpi_catalogue(spark)
    )
    kpi_df = kpis.kpi_vs_target(book, dates.through_run_date, catalogue_df)
    return kpi_df.select("name", "value", "target", "meets_target")
