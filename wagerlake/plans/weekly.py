"""The weekly job: revenue, retention, ARPU and segment reports for a run date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.concurrency import run_concurrently
from wagerlake.core.joins import union_all
from wagerlake.functions.money import MONEY_TOTAL_TYPE
from wagerlake.functions.periods import Period
from wagerlake.functions.rounding import rounded_ratio
from wagerlake.operators.retention import retention_cohorts
from wagerlake.operators.revenue import daily_ggr, monthly_arpu
from wagerlake.operators.segments import spend_by_segment
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse

# Each report covers the run date and this many days before it.
REVENUE_DAYS = 7
RETENTION_DAYS = 60
ARPU_DAYS = 90

LATEST_COHORTS = 10

REPORTS = ("ggr", "retention", "arpu", "rfm")


def revenue_report(book: Sportsbook, run_date: date) -> DataFrame:
    """Return the week's daily GGR, with total GGR and the unweighted mean hold on every row."""
    # An unpartitioned window is safe here: there is only one row per day and currency.
    week_window = Window.partitionBy()
    hold = F.col("hold_pct").cast(MONEY_TOTAL_TYPE)
    mean_hold = rounded_ratio(
        F.sum(hold).over(week_window),
        F.count(hold).over(week_window),
        2,
        half_even=True,
    )
    return (
        daily_ggr(book, Period.lookback(run_date, REVENUE_DAYS))
        .withColumn("total_ggr", F.sum("ggr").over(week_window).cast(MONEY_TOTAL_TYPE))
        .withColumn("avg_hold_pct", mean_hold)
        .orderBy("settlement_date", "currency")
    )


def retention_report(book: Sportsbook, run_date: date) -> DataFrame:
    """Return the ten latest retention cohorts, oldest first."""
    cohorts = retention_cohorts(book, Period.lookback(run_date, RETENTION_DAYS))
    return (
        cohorts.orderBy(F.desc("cohort_date"))
        .limit(LATEST_COHORTS)
        .orderBy("cohort_date")
    )


def arpu_report(book: Sportsbook, run_date: date) -> DataFrame:
    """Return ARPU per month, latest first. The first and last months may be partial."""
    return monthly_arpu(book, Period.lookback(run_date, ARPU_DAYS)).orderBy(
        F.desc("yr_month")
    )


def segment_report(warehouse: Warehouse) -> DataFrame:
    """Return player counts and mean stakes per segment from the daily job's RFM mart."""
    return spend_by_segment(warehouse.table("mart_player_rfm").read()).orderBy(
        F.desc("avg_spend")
    )


def _headline_metrics(name: str, report: DataFrame) -> DataFrame:
    item_expr, value_expr = {
        "ggr": ("'total'", "zeroifnull(sum(ggr))"),
        "retention": ("string(cohort_date)", "d1_retention_pct"),
        "arpu": ("yr_month", "arpu"),
        "rfm": ("'players'", "zeroifnull(sum(players))"),
    }[name]
    return report.selectExpr(
        f"'{name}' AS section", f"{item_expr} AS item", f"double({value_expr}) AS value"
    ).where("value IS NOT NULL")


def run_weekly(
    book: Sportsbook,
    warehouse: Warehouse,
    run_date: date,
    reports: Collection[str] = REPORTS,
) -> DataFrame:
    """Write each report to ``weekly/<run date>/<report>`` and return their headline metrics.

    Revenue, retention and ARPU run concurrently, and the failure of one does not stop the other
    two. The segment report runs once they have succeeded. Pass a subset of ``reports`` to retry
    only those.
    """
    if not reports or set(reports) - set(REPORTS):
        raise ValueError(f"Choose one or more reports from {', '.join(REPORTS)}")
    builders = {
        "ggr": lambda: revenue_report(book, run_date),
        "retention": lambda: retention_report(book, run_date),
        "arpu": lambda: arpu_report(book, run_date),
        "rfm": lambda: segment_report(warehouse),
    }

    def store_report(name: str) -> DataFrame:
        return warehouse.store(
            f"weekly/{run_date.isoformat()}/{name}", builders[name]()
        )

    stored = run_concurrently(
        book.spark, store_report, [name for name in reports if name != "rfm"]
    )
    if "rfm" in reports:
        stored["rfm"] = store_report("rfm")
    return union_all(_headline_metrics(name, report) for name, report in stored.items())
