"""Betting volume and revenue by sport and competition.

Unless documented otherwise, a bet's full stake and payout are counted once per leg, so an
accumulator contributes to every sport it includes and totals exceed the bet-level totals.
With ``allocate=True`` amounts are split equally across the legs instead. ``allocated_ggr`` also
retains amounts not attributable to a sport, so it reconciles exactly with the bet-level totals.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension
from wagerlake.functions.betting import is_settled
from wagerlake.functions.money import cents_to_decimal, to_cents, money_sum
from wagerlake.functions.periods import ALL_TIME, Period, day_of, month_label, month_of
from wagerlake.functions.rounding import rounded_percent, rounded_ratio
from wagerlake.operators import legs
from wagerlake.operators.revenue import settlements
from wagerlake.sources.schema import MONEY
from wagerlake.sources.sportsbook import Sportsbook

RECENT_DAYS = 30


def bet_volume_by_sport(
    book: Sportsbook, period: Period = ALL_TIME, allocate: bool = False
) -> DataFrame:
    """Aggregate legs, distinct bettors and stakes by placement day, sport and bet type."""
    period_book = legs.restrict_to_bets(book, book.placed_in(period))
    bets = legs.amounts_per_leg(period_book, allocate).select(
        "bet_id",
        "user_id",
        day_of("placed_ts").alias("bet_date"),
        "bet_type",
        "stake_cents",
    )
    selections = legs.selections_with_sport(book, "sport")
    return (
        join_dimension(
            bets,
            legs.leg_counts(period_book, selections),
            "bet_id",
            skew_of=period_book.bets,
        )
        .groupBy("bet_date", "sport", "bet_type")
        .agg(
            F.sum("legs").alias("bet_count"),
            F.count_distinct("user_id").alias("unique_bettors"),
            money_sum(F.expr("legs * stake_cents")).alias("total_stakes"),
            F.max("stake_cents").alias("max_cents"),
        )
        .withColumn("avg_stake", rounded_ratio("total_stakes", "bet_count", 2))
        .withColumn("max_stake", cents_to_decimal("max_cents", MONEY))
        .drop("max_cents")
    )


def sport_performance(
    book: Sportsbook, as_of: datetime, allocate: bool = False
) -> DataFrame:
    """Return matches, legs, stakes, GGR and hold per sport for bets settled in the last 30 days."""
    settled_bets = book.settled_in(Period.trailing(as_of, RECENT_DAYS)).where(
        is_settled()
    )
    return (
        legs.selection_totals(legs.restrict_to_bets(book, settled_bets), allocate)
        .join(legs.selections_with_sport(book, "sport", "event_id"), "selection_id")
        .groupBy("sport")
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.sum("legs").alias("bets"),
            money_sum("stake_cents").alias("total_staked"),
            money_sum("ggr_cents").alias("ggr"),
        )
        .withColumn("hold_pct", rounded_percent("ggr", "total_staked", 2))
        .withColumn("avg_stake", rounded_ratio("total_staked", "bets", 2))
    )


def top_competitions(
    book: Sportsbook, as_of: datetime, top: int = 20, allocate: bool = False
) -> DataFrame:
    """Return the top competitions by stakes placed in the last 30 days, in descending order.

    Competitions with the same sport, name and country are grouped together.
    """
    group_columns = ["sport", "competition", "country_code"]
    recent_book = legs.restrict_to_bets(
        book, book.placed_in(Period.trailing(as_of, RECENT_DAYS))
    )
    bets = legs.amounts_per_leg(recent_book, allocate).select(
        "bet_id", "user_id", "stake_cents"
    )
    selections = legs.selections_with_sport(book, *group_columns)
    return (
        join_dimension(
            bets,
            legs.leg_counts(recent_book, selections),
            "bet_id",
            skew_of=recent_book.bets,
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("legs").alias("bet_count"),
            F.count_distinct("user_id").alias("unique_bettors"),
            money_sum(F.expr("legs * stake_cents")).alias("total_staked"),
        )
        .orderBy(F.desc("total_staked"), *map(F.asc_nulls_last, group_columns))
        .limit(top)
    )


def live_prematch_split(
    book: Sportsbook, as_of: datetime, allocate: bool = False
) -> DataFrame:
    """Aggregate legs and stakes from the last 30 days by whether the match is currently live.

    Bets on finished matches all count as prematch; ``in_play_by_start_time`` uses placement time
    instead. Percentages divide leg-level stakes by bet-level stakes, so they can exceed 100%.
    """
    recent_book = legs.restrict_to_bets(
        book, book.placed_in(Period.trailing(as_of, RECENT_DAYS))
    )
    matches = book.sport_events.selectExpr(
        "event_id", "IF(status = 'live', 'in_play', 'prematch') AS bet_category"
    )
    total_stakes = recent_book.bets.agg(money_sum(to_cents("stake"))).scalar()
    return (
        legs.selection_totals(recent_book, allocate)
        .join(legs.selections_for_matches(book, matches), "selection_id")
        .groupBy("bet_category")
        .agg(
            F.sum("legs").alias("bets"), money_sum("stake_cents").alias("total_staked")
        )
        .withColumn(
            "pct_of_total_stakes", rounded_percent("total_staked", total_stakes, 1)
        )
    )


def in_play_by_start_time(book: Sportsbook) -> DataFrame:
    """Return the share of distinct legs placed at or after kick-off, per month and sport."""
    bets = legs.colocate_by_bet(
        book, book.bets.select("bet_id", "placed_ts"), skew_of=book.bets
    )
    placements = bets.groupBy("bet_id").agg(F.min("placed_ts").alias("placed_ts"))
    selections = legs.selections_with_sport(book, "sport", "kick_off")
    distinct_legs = legs.legs_by_bet(book, selections).distinct()
    return (
        join_dimension(distinct_legs, placements, "bet_id", skew_of=book.bet_selections)
        .groupBy(month_of("placed_ts").alias("yr_month"), "sport")
        .agg(
            F.count("*").alias("legs"),
            F.count_if(F.expr("placed_ts >= kick_off")).alias("in_play_legs"),
        )
        .withColumn("yr_month", month_label("yr_month"))
        .withColumn("in_play_pct", F.expr("100 * in_play_legs / legs"))
    )


def allocated_ggr(
    book: Sportsbook,
    selections: DataFrame,
    group_column: str,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Aggregate monthly stakes and GGR by currency and the ``group_column`` of ``selections``.

    Each settled bet is split equally across its distinct selections. Unmatched shares and bets
    without legs are grouped under null, so monthly totals reconcile with the bet-level totals.
    """
    settled_bets = settlements(book.settled_in(period), "bet_id", "currency").drop(
        "user_id"
    )
    dated_bets = settled_bets.where("settlement_date IS NOT NULL")
    shares = legs.leg_shares(book, selections.select("selection_id", group_column))
    return (
        join_dimension(dated_bets, shares, "bet_id", "left", skew_of=book.bets)
        .fillna(1.0, ["share"])
        .groupBy(
            month_of("settlement_date").alias("yr_month"), "currency", group_column
        )
        .agg(
            F.sum("share").alias("bet_shares"),
            F.expr("sum(share * stake_cents) / 100").alias("stakes"),
            F.expr("sum(share * ggr_cents) / 100").alias("ggr"),
        )
        .withColumn("yr_month", month_label("yr_month"))
    )


def sport_ggr_allocated(book: Sportsbook, period: Period = ALL_TIME) -> DataFrame:
    """Return ``allocated_ggr`` grouped by sport."""
    return allocated_ggr(
        book, legs.selections_with_sport(book, "sport"), "sport", period
    )
