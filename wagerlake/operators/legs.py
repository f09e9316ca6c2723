"""Joins from bets through their legs to markets, matches, competitions and sports.

The small dimension tables are first denormalised to one row per selection, so the legs table,
which is the largest, needs only two joins: one on ``selection_id`` and one on ``bet_id``.
Orphaned rows are dropped by the inner joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.id_sets import build_id_filter
from wagerlake.core.joins import (
    repartition_by_key,
    fits_broadcast,
    join_dimension,
    may_have_large_groups,
    sample_key_frequencies,
)
from wagerlake.functions.betting import ggr_cents
from wagerlake.functions.money import to_cents
from wagerlake.sources.sportsbook import Sportsbook

# The additive columns of ``selection_totals``.
LEG_TOTALS = ("legs", "won_legs", "stake_cents", "ggr_cents")


def selections_for_markets(book: Sportsbook, markets: DataFrame) -> DataFrame:
    """Return one row per selection in the given markets, including the market columns."""
    selections = book.selections.select("selection_id", "market_id")
    return join_dimension(
        selections, markets, "market_id", skew_of=book.selections, bounded=True
    )


def selections_for_matches(book: Sportsbook, matches: DataFrame) -> DataFrame:
    """Return one row per selection in the given matches, including the match columns."""
    markets = book.markets.select("market_id", "event_id")
    match_markets = join_dimension(
        markets, matches, "event_id", skew_of=book.markets, bounded=True
    )
    return selections_for_markets(book, match_markets)


def selections_for_competitions(book: Sportsbook, competitions: DataFrame) -> DataFrame:
    """Return one row per selection in ``competitions``, with their columns and ``kick_off``."""
    matches = book.sport_events.selectExpr(
        "event_id",
        "competition_id",
        "coalesce(actual_start, scheduled_start) AS kick_off",
    )
    selections = selections_for_matches(book, matches)
    return join_dimension(
        selections,
        competitions,
        "competition_id",
        skew_of=book.sport_events,
        bounded=True,
    )


def selections_with_sport(book: Sportsbook, *columns: str) -> DataFrame:
    """Return one row per selection that joins to a sport, with the requested dimension columns."""
    competitions = book.competitions.withColumnRenamed("name", "competition")
    with_sport = join_dimension(
        competitions, book.sports.selectExpr("sport_id", "name AS sport"), "sport_id"
    )
    return selections_for_competitions(book, with_sport).select(
        "selection_id", *columns
    )


def restrict_to_bets(book: Sportsbook, bets: DataFrame) -> Sportsbook:
    """Restrict the sportsbook to the given bets and prune most legs of other bets.

    Legs have no timestamp, but ids tend to increase over time, so for recent bets the scan skips
    most legs, and other non-matching legs are filtered before any shuffle. Legs of the given bets
    are never dropped. Small legs tables are not pruned, as finding the ids costs more than it saves.
    """
    if fits_broadcast(book.bet_selections):
        return book.replacing(bets=bets)
    legs = book.bet_selections.transform(build_id_filter(bets, "bet_id"))
    return book.replacing(bets=bets, bet_selections=legs)


def colocate_by_bet(book: Sportsbook, df: DataFrame, skew_of: DataFrame) -> DataFrame:
    """Co-partition bets or legs by ``bet_id`` so that they join without another shuffle."""
    return repartition_by_key(
        df, "bet_id", skew_of, size_of=[book.bets, book.bet_selections]
    )


def legs_by_bet(
    book: Sportsbook, selections: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join legs to ``selections`` and partition the result for aggregations and joins by bet."""
    legs = book.bet_selections
    if not (fits_broadcast(legs) or fits_broadcast(selections)):
        sample_key_frequencies(legs, "selection_id", "bet_id")
    leg_keys = legs.select("bet_id", "selection_id")
    enriched = join_dimension(
        leg_keys, selections, "selection_id", how, skew_of=legs, bounded=True
    )
    return colocate_by_bet(book, enriched, skew_of=legs)


def has_duplicate_bet_skew(book: Sportsbook) -> bool:
    """Check whether a bet id may have thousands of rows, risking fan-out in a bets-to-legs join."""
    return any(
        may_have_large_groups(df, "bet_id") for df in (book.bet_selections, book.bets)
    )


def leg_counts(
    book: Sportsbook, selections: DataFrame, distinct: bool = False, how: str = "inner"
) -> DataFrame:
    """Return each bet's legs with the columns of ``selections`` and a ``legs`` count per row.

    Each row is normally one leg. Aggregating a bet's identical rows takes an extra pass, so it is
    done only if ``has_duplicate_bet_skew``. With ``distinct``, a selection counts once per bet.
    """
    legs = legs_by_bet(book, selections, how)
    legs = (legs.distinct() if distinct else legs).drop("selection_id")
    if has_duplicate_bet_skew(book):
        return legs.groupBy(*legs.columns).agg(F.count("*").alias("legs"))
    return legs.withColumn("legs", F.lit(1))


def leg_shares(book: Sportsbook, selections: DataFrame) -> DataFrame:
    """Normalise ``leg_counts`` to each row's ``share`` of its bet's distinct selections.

    Legs with no match in ``selections`` are kept with nulls, so a bet's shares sum to 1.
    """
    share = F.col("legs") / F.sum("legs").over(Window.partitionBy("bet_id"))
    counts = leg_counts(book, selections, distinct=True, how="left")
    return counts.withColumn("share", share).drop("legs")


def amounts_per_leg(book: Sportsbook, allocate: bool) -> DataFrame:
    """Return bets with the ``stake_cents`` and ``ggr_cents`` attributed to each of their legs.

    Each leg gets the bet's full amount or, with ``allocate``, an equal split across its leg rows.
    """
    amounts = {"stake_cents": to_cents("stake"), "ggr_cents": ggr_cents()}
    if not allocate:
        return book.bets.withColumns(amounts)
    legs_per_bet = book.bet_selections.groupBy("bet_id").agg(
        F.count("*").alias("parts")
    )
    allocated_amounts = {
        name: amount / F.col("parts") for name, amount in amounts.items()
    }
    return join_dimension(book.bets, legs_per_bet, "bet_id").withColumns(
        allocated_amounts
    )


def selection_totals(book: Sportsbook, allocate: bool) -> DataFrame:
    """Aggregate ``amounts_per_leg`` into the ``LEG_TOTALS`` columns per selection."""
    agg_cols = [F.sum(name).alias(name) for name in LEG_TOTALS]
    bets = amounts_per_leg(book, allocate).selectExpr(
        "bet_id",
        "1 AS legs",
        "int(status = 'won') AS won_legs",
        "stake_cents",
        "ggr_cents",
    )
    if has_duplicate_bet_skew(book):
        bets = bets.groupBy("bet_id").agg(*agg_cols)
    legs = book.bet_selections
    joined = join_dimension(
        legs.select("bet_id", "selection_id"), bets, "bet_id", skew_of=legs
    )
    return joined.groupBy("selection_id").agg(*agg_cols)


def bet_sport_pairs(book: Sportsbook) -> DataFrame:
    """Return the distinct bet id and sport pairs, derived from each bet's legs."""
    legs = legs_by_bet(book, selections_with_sport(book, "sport"))
    return legs.select("bet_id", "sport").distinct()


def bets_with_competitions(book: Sportsbook) -> DataFrame:
    """Join bets with a non-null user id to their ``leg_counts`` per known competition."""
    selections = selections_for_competitions(
        book, book.competitions.select("competition_id")
    )
    counts = leg_counts(book, selections.select("selection_id", "competition_id"))
    bets = book.bets.where("user_id IS NOT NULL").select(
        "bet_id", "user_id", "placed_ts"
    )
    return join_dimension(bets, counts, "bet_id", skew_of=book.bets)
