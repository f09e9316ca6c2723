"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from wagerlake.plans.audit import run_domain_audit
from wagerlake.plans.quarantine import quarantine_bets
from wagerlake.quality import constraints, gate, settlement, volumes
from wagerlake.queries.dates import H1_2024, ReportDates
from wagerlake.sources.schema import TABLES
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse


def quality_gate(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return the results of all eight quality checks without raising on failures."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return gate.quality_report(book, dates.exported_at)


def no_null_user_ids(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Check that no bet has a null user ID."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return gate.quality_report(book, dates.exported_at, ["no_null_user_ids"])


def no_orphan_bets(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Check that every bet references an existing user."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return gate.quality_report(book, dates.exported_at, ["no_orphan_bets"])


def no_negative_stakes(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Check that every stake is positive."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return gate.quality_report(book, dates.exported_at, ["no_negative_stakes"])


def no_future_settled_dates(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Check that no bet was settled after the export timestamp."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return gate.quality_report(book, dates.exported_at, ["no_future_settled_dates"])


def stake_vs_payout_consistency(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Check that won bets have a payout and lost bets do not."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return gate.quality_report(book, dates.exported_at, ["stake_vs_payout_consistency"])


def no_duplicate_bets(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Check that bet IDs are unique."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return gate.quality_report(book, dates.exported_at, ["no_duplicate_bets"])


def selection_odds_range(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Check that all odds are between 1 and 1000."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return gate.quality_report(book, dates.exported_at, ["selection_odds_range"])


def experiment_variant_balance(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Check that every experiment has 40% to 60% of its users in the control group."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return gate.quality_report(book, dates.exported_at, ["experiment_variant_balance"])


def bets_quarantine(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Quarantine invalid bets and return them with their failed checks."""
    book = Sportsbook.from_parquet(spark, data_dir)
    result = quarantine_bets(book, Warehouse.temporary(spark), dates.exported_at)
    return result.quarantined.select(
        "bet_id",
        "user_id",
        "stake",
        "actual_payout",
        "status",
        "settled_ts",
        "failed_checks",
    )


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary, unique and foreign key violations."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return constraints.key_audit(book)


def domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls and disallowed values per column, with warnings for required columns."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return run_domain_audit(book, Warehouse.temporary(spark)).drop(
        "required", "missing_required"
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of key, not-null and allowed-value constraints."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return constraints.constraint_audit(book)


def settlement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bets whose status is inconsistent with the results of their legs."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return settlement.settlement_audit(book)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the eleven tables."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return volumes.row_counts({name: book.table(name) for name in TABLES})
