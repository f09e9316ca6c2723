"""KPI catalogue and scorecards that compare actual values against targets."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.core.literals import create_small_dataframe
from wagerlake.core.scratch import materialise
from wagerlake.functions.money import cents_to_decimal
from wagerlake.functions.periods import Period, month_of
from wagerlake.functions.rounding import rounded_percent, rounded_ratio
from wagerlake.operators.acquisition import registrations
from wagerlake.operators.engagement import active_days, daily_active_players
from wagerlake.operators.retention import RETENTION_DAYS, aggregate_cohort_retention
from wagerlake.operators.revenue import filter_known_players, settlements
from wagerlake.sources.sportsbook import Sportsbook

# A scorecard covers its run date and this many days before it.
SCORECARD_DAYS = 30


class Kpi(NamedTuple):
    name: str
    display: str
    unit: str
    target: float | None
    tags: tuple[str, ...]


# The KPIs that the business tracks, with their agreed targets.
CATALOGUE = {
    kpi.name: kpi
    for kpi in (
        Kpi("ggr_daily", "Daily GGR", "currency", None, ("revenue", "core")),
        Kpi("hold_pct", "Hold %", "pct", 6.0, ("revenue", "core")),
        Kpi("dap", "Daily Active Players", "count", None, ("engagement",)),
        Kpi("map", "Monthly Active Players", "count", None, ("engagement",)),
        Kpi("arpu", "ARPU", "currency", None, ("revenue", "engagement")),
        Kpi("day1_retention", "Day-1 Retention", "pct", 30.0, ("retention",)),
        Kpi("day7_retention", "Day-7 Retention", "pct", 20.0, ("retention",)),
        Kpi("day30_retention", "Day-30 Retention", "pct", 12.0, ("retention",)),
        Kpi("ftd_rate", "First Time Deposit Rate", "pct", 40.0, ("acquisition",)),
        Kpi("first_bet_rate", "First Bet Rate", "pct", 75.0, ("acquisition",)),
    )
}

# Dashboard descriptions of how each KPI is calculated over a period.
DESCRIPTIONS = {
    "ggr_daily": "Stakes less payouts of known players, per day on which bets were settled",
    "hold_pct": "The share of settled stakes that the book kept",
    "dap": "Mean number of players over the days that had bets",
    "map": "Mean number of players over the months that had bets",
    "arpu": "GGR per player and month",
    **{
        f"day{days}_retention": f"Players who bet again on day {days} after their first bet"
        for days in RETENTION_DAYS
    },
    "ftd_rate": "New accounts that ever completed a deposit",
    "first_bet_rate": "New accounts with a deposit that ever placed a bet",
}


def kpi_catalogue(spark: SparkSession) -> DataFrame:
    """Return the KPI catalogue as a DataFrame."""
    return create_small_dataframe(
        spark,
        [(*kpi, DESCRIPTIONS[kpi.name]) for kpi in CATALOGUE.values()],
        """name string, display string, unit string, target double, tags array<string>,
           description string""",
    )


def _daily_revenue(book: Sportsbook, period: Period) -> DataFrame:
    return (
        filter_known_players(book, settlements(book.settled_in(period)))
        .groupBy(F.col("settlement_date").alias("day"))
        .agg(
            F.sum("stake_cents").alias("stake_cents"),
            F.sum("ggr_cents").alias("ggr_cents"),
        )
    )


def scorecard_history(book: Sportsbook, start_date: date, end_date: date) -> DataFrame:
    """Compute scorecard metrics for each run date in the range whose window has revenue.

    Bets are pre-aggregated by day, then each day is exploded into every window that contains it.
    Hold is stake-weighted, and average active players excludes days without bets.
    """
    period = Period.days(start_date - timedelta(days=SCORECARD_DAYS), end_date)
    daily_players = daily_active_players(book, period).withColumnRenamed(
        "activity_date", "day"
    )
    window_totals = (
        union_all([_daily_revenue(book, period), daily_players])
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(SCORECARD_DAYS)))
        )
        .groupBy(F.date_add("day", "days_later").alias("as_of"))
        .agg(
            F.sum("stake_cents").alias("stake_cents"),
            F.sum("ggr_cents").alias("ggr_cents"),
            F.sum("dap").alias("player_days"),
            F.count("dap").alias("betting_days"),
        )
        .where(F.col("as_of").between(start_date, end_date) & F.isnotnull("ggr_cents"))
    )
    hold_pct = rounded_percent("ggr_cents", "stake_cents", 2, half_even=True)
    average_players = rounded_ratio("player_days", "betting_days", 0, half_even=True)
    return window_totals.select(
        "as_of",
        cents_to_decimal("ggr_cents").alias("ggr_30d"),
        F.zeroifnull(hold_pct).alias("hold_pct"),
        F.zeroifnull(average_players).cast("bigint").alias("avg_dap"),
    )


def scorecard(book: Sportsbook, as_of: date) -> DataFrame:
    """Return GGR, hold and average daily active players as of a run date; empty if no revenue."""

    def build_kpi_struct(
        kpi: str, value_col: str, unit: str, target: float | None = None
    ) -> Column:
        return F.struct(
            F.lit(kpi).alias("kpi"),
            F.col(value_col).cast("double").alias("value"),
            F.lit(unit).alias("unit"),
            F.lit(target).cast("double").alias("target"),
        )

    kpi_structs = F.array(
        build_kpi_struct("GGR (30d)", "ggr_30d", "currency"),
        build_kpi_struct("Hold %", "hold_pct", "pct", CATALOGUE["hold_pct"].target),
        build_kpi_struct("Avg DAP", "avg_dap", "count"),
    )
    return scorecard_history(book, as_of, as_of).select(F.inline(kpi_structs))


def _kpi_values(book: Sportsbook, period: Period) -> DataFrame:
    """Return one ``name`` and ``value`` row per KPI; division by zero yields a null value.

    The five activity and retention KPIs share a single scan of the bets.
    """
    activity = materialise(active_days(book, period.extended(max(RETENTION_DAYS))))

    def count_players_by(period_starts: Column) -> DataFrame:
        exploded = activity.select(
            "user_id", F.explode(F.array_distinct(period_starts)).alias("start")
        )
        return exploded.groupBy("start").agg(F.count("user_id").alias("players"))

    def aggregate_kpis(df: DataFrame, **kpi_exprs: str) -> DataFrame:
        agg_cols = (
            F.expr(expr).cast("double").alias(name) for name, expr in kpi_exprs.items()
        )
        return df.agg(*agg_cols).unpivot([], list(kpi_exprs), "name", "value")

    monthly_revenue = (
        _daily_revenue(book, period)
        .groupBy(month_of("day").alias("start"))
        .agg(
            F.count("*").alias("days"),
            F.sum("stake_cents").alias("stake_cents"),
            F.sum("ggr_cents").alias("ggr_cents"),
        )
    )
    days_in_period = F.filter("days", period.covers)
    monthly_players = count_players_by(
        F.transform(days_in_period, lambda day: F.trunc(day, "month"))
    )
    retention_rates = {
        f"day{days}_retention": f"try_divide(100 * sum(retained_d{days}), sum(cohort_size))"
        for days in RETENTION_DAYS
    }
    return union_all(
        [
            aggregate_kpis(
                monthly_revenue.join(monthly_players, "start", "full"),
                ggr_daily="try_divide(sum(ggr_cents), 100 * sum(days))",
                hold_pct="try_divide(100D * sum(ggr_cents), sum(stake_cents))",
                map="avg(players)",
                arpu="""try_divide(sum(ggr_cents) FILTER (WHERE players IS NOT NULL),
                                   100 * sum(players) FILTER (WHERE days IS NOT NULL))""",
            ),
            aggregate_kpis(count_players_by(days_in_period), dap="avg(players)"),
            aggregate_kpis(
                aggregate_cohort_retention(activity, period), **retention_rates
            ),
            aggregate_kpis(
                registrations(book, period),
                ftd_rate="try_divide(100 * count_if(has_deposited), count(*))",
                first_bet_rate="""try_divide(100 * count_if(has_deposited AND has_bet),
                                             count_if(has_deposited))""",
            ),
        ]
    )


def kpi_vs_target(
    book: Sportsbook, period: Period, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return each catalogue entry with its ``value`` for the period and a ``meets_target`` flag.

    Pass a stored ``catalogue`` to override the built-in targets.
    """
    if catalogue is None:
        catalogue = kpi_catalogue(book.spark)
    return catalogue.join(_kpi_values(book, period), "name", "left").withColumn(
        "meets_target", F.col("value") >= F.col("target")
    )
