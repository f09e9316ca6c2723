"""Reports that run a batch job once against a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.operators import close
from wagerlake.plans import enrolment, feed, marts, player_reports, restatement, weekly
from wagerlake.queries.dates import H1_2024, ReportDates
from wagerlake.sources.bet_feed import ACCEPTED, REJECTED, SKIPPED, is_skipped
from wagerlake.sources.schema import BET_FEED, BETS
from wagerlake.sources.sportsbook import Sportsbook, read_table
from wagerlake.sources.warehouse import Warehouse


def _warehouse_with_rfm_mart(book: Sportsbook) -> Warehouse:
    warehouse = Warehouse.temporary(book.spark)
    marts.store_marts(book, warehouse, ["mart_player_rfm"])
    return warehouse


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five views, and return their control totals as read through the catalog."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return marts.control_totals(
        {name: spark.table(name) for name in marts.publish_views(book)}
    )


def materialise_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the three marts, and return their control totals."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return marts.control_totals(marts.store_marts(book, Warehouse.temporary(spark)))


def marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views, materialise the marts, and return the control totals of all eight."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return marts.refresh_marts(book, Warehouse.temporary(spark))


def weekly_ggr_report(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return the week's daily GGR, with total GGR and mean hold."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return weekly.revenue_report(book, dates.run_date)


def weekly_retention_report(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return retention for the ten latest daily cohorts."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return weekly.retention_report(book, dates.run_date)


def weekly_arpu_report(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return monthly revenue per active player over the last 90 days."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return weekly.arpu_report(book, dates.run_date)


def weekly_rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the RFM mart, and return its player counts and mean stakes per segment."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return weekly.segment_report(_warehouse_with_rfm_mart(book))


def weekly_report(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Run the weekly job, and return the headline metrics of its four reports."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return weekly.run_weekly(book, _warehouse_with_rfm_mart(book), dates.run_date)


def bet_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bet feed, and return each line labelled as accepted, rejected or skipped."""
    lines = read_table(spark, data_dir, BET_FEED)
    warehouse = Warehouse.temporary(spark)
    feed.load_feed(warehouse, lines, "all")
    dfs_by_outcome = {
        ACCEPTED: warehouse.table(feed.FEED_BETS).read(),
        REJECTED: warehouse.table(feed.FEED_QUARANTINE).read(),
        SKIPPED: lines.where(is_skipped()),
    }
    labelled = (
        df.withColumn("outcome", F.lit(outcome))
        for outcome, df in dfs_by_outcome.items()
    )
    return union_all(labelled).select("line_id", "outcome", *BETS.columns)


def bet_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with one current row per bet, upsert the feed into it, and return the table."""
    book = Sportsbook.from_parquet(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feed.seed_current_bets(warehouse, book.bets)
    feed.merge_feed(warehouse, read_table(spark, data_dir, BET_FEED))
    current_bets = feed.current_bets_table(warehouse).read()
    return current_bets.select(
        "bet_id", "status", "stake", "actual_payout", "settled_ts", "origin"
    )


def ggr_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every feed delivery to daily revenue, and return the restatement journal."""
    book = Sportsbook.from_parquet(spark, data_dir)
    revenue = restatement.RestatedRevenue(book, Warehouse.temporary(spark))
    revenue.apply(read_table(spark, data_dir, BET_FEED))
    return revenue.journal()


def monthly_close(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return placed, closed and open stakes and net revenue per month and currency."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return close.monthly_close(book, dates.first_day, dates.run_date)


def experiment_enrolment(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Enrol every active player in each running experiment, and return all assignments."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return enrolment.enrol_players(book, Warehouse.temporary(spark), dates.exported_at)


def player_reports_export(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Export lifetime values and segments as sorted CSV, and return the row order as read back."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return player_reports.export_player_reports(
        book, Warehouse.temporary(spark), dates.exported_at
    )
