"""Market-level metrics: margins, hold, odds calibration and open liability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.id_sets import anti_join_ids
from wagerlake.core.joins import join_dimension
from wagerlake.core.ranking import with_weight_below
from wagerlake.core.scratch import materialise
from wagerlake.functions.betting import (
    MAX_ODDS,
    MIN_ODDS,
    ggr_cents,
    implied_probability,
    is_settled,
)
from wagerlake.functions.money import to_cents, money_sum
from wagerlake.functions.periods import ALL_TIME, Period
from wagerlake.functions.rounding import rounded, rounded_percent
from wagerlake.operators import legs
from wagerlake.operators.sports import allocated_ggr
from wagerlake.sources.sportsbook import Sportsbook

# Odds brackets as (label, exclusive upper bound) pairs.
ODDS_BRACKETS = (
    ("< 1.50 (heavy fav)", 1.5),
    ("1.50 – 1.99", 2),
    ("2.00 – 2.99", 3),
    ("3.00 – 4.99", 5),
    ("5.00 – 9.99", 10),
    ("10.00+", None),
)


def _selections_with_market_type(book: Sportsbook) -> DataFrame:
    markets = book.markets.select("market_id", "market_type")
    return legs.selections_for_markets(book, markets).drop("market_id")


def theoretical_margin(book: Sportsbook) -> DataFrame:
    """Compute mean implied probability per market type and its excess over 1 / selection count.

    The count covers the whole market type, so the two values converge when there are many markets.
    See ``hold_vs_overround`` for the margin priced into each market.
    """
    probability = implied_probability("odds")
    market_totals = book.selections.groupBy("market_id").agg(
        F.count("*").alias("selections"),
        F.count(probability).alias("prices"),
        F.sum(probability).alias("probability"),
    )
    return (
        market_totals.join(book.markets, "market_id")
        .groupBy("market_type")
        .agg(
            F.count("*").alias("markets_offered"),
            F.sum("selections").alias("selections"),
            F.expr("100 * try_divide(sum(probability), sum(prices))").alias("implied"),
        )
        .withColumn("avg_implied_prob_pct", rounded("implied", 2))
        .withColumn(
            "theoretical_margin_pct", rounded(F.expr("implied - 100 / selections"), 2)
        )
        .drop("implied")
    )


def market_hold(
    book: Sportsbook, period: Period = ALL_TIME, allocate: bool = False
) -> DataFrame:
    """Compute hold and win rate per market type over the legs of bets settled in ``period``.

    Each leg inherits its bet's outcome and full amounts. ``allocate`` splits amounts across legs.
    """
    settled_bets = book.settled_in(period).where(is_settled())
    return (
        legs.selection_totals(legs.restrict_to_bets(book, settled_bets), allocate)
        .join(_selections_with_market_type(book), "selection_id")
        .groupBy("market_type")
        .agg(
            F.sum("legs").alias("settled_bets"),
            money_sum("stake_cents").alias("total_staked"),
            money_sum("ggr_cents").alias("ggr"),
            rounded_percent(F.sum("ggr_cents"), F.sum("stake_cents"), 2).alias(
                "actual_hold_pct"
            ),
            rounded_percent(F.sum("won_legs"), F.sum("legs"), 1).alias("win_rate_pct"),
        )
    )


def market_ggr_allocated(book: Sportsbook, period: Period = ALL_TIME) -> DataFrame:
    """Compute monthly stakes and GGR per market type, splitting each bet equally across legs."""
    return allocated_ggr(
        book, _selections_with_market_type(book), "market_type", period
    )


def _bracket_number(odds_col: str) -> Column:
    return sum(
        (F.col(odds_col) >= bound).cast("int") for _, bound in ODDS_BRACKETS[:-1]
    )


def odds_calibration(book: Sportsbook) -> DataFrame:
    """Compare implied and actual win rates of resolved legs, bucketed by odds at placement.

    A void selection counts as not won.
    """
    probability = implied_probability("odds_at_place")
    selection_totals = book.bet_selections.groupBy(
        "selection_id", _bracket_number("odds_at_place").alias("bracket")
    ).agg(
        F.count("*").alias("legs"),
        F.count(probability).alias("prices"),
        F.sum(probability).alias("probability"),
    )
    return (
        selection_totals.join(
            book.selections.where("result IS NOT NULL"), "selection_id"
        )
        .groupBy("bracket")
        .agg(
            F.sum("legs").alias("selections"),
            F.expr("sum(IF(result = 'win', legs, 0))").alias("wins"),
            F.expr("100 * try_divide(sum(probability), sum(prices))").alias("implied"),
        )
        .orderBy("bracket")
        .select(
            F.lit([label for label, _ in ODDS_BRACKETS])[F.col("bracket")].alias(
                "odds_bracket"
            ),
            "selections",
            rounded("implied", 1).alias("implied_prob_pct"),
            rounded_percent("wins", "selections", 1).alias("actual_win_pct"),
            rounded(F.expr("100 * wins / selections - implied"), 2).alias(
                "calibration_delta"
            ),
        )
    )


def _singles_per_selection(book: Sportsbook) -> DataFrame:
    """Sum stakes and GGR per selection for settled singles with exactly one distinct selection."""
    single_selection_bets = (
        book.bet_selections.groupBy("bet_id")
        .agg(
            F.min("selection_id").alias("selection_id"),
            F.max("selection_id").alias("highest"),
        )
        .where("selection_id = highest")
    )
    return (
        book.bets.where(is_settled() & (F.col("bet_type") == "single"))
        .groupBy("bet_id")
        .agg(
            F.sum(to_cents("stake")).alias("stake_cents"),
            F.sum(ggr_cents()).alias("ggr_cents"),
        )
        .join(single_selection_bets, "bet_id")
        .groupBy("selection_id")
        .agg(
            F.sum("stake_cents").alias("stake_cents"),
            F.sum("ggr_cents").alias("ggr_cents"),
        )
    )


def hold_vs_overround(book: Sportsbook) -> DataFrame:
    """Compare each market type's average overround with the actual hold on its singles.

    A market's overround is the sum of its implied probabilities minus 1. Both metrics include
    only markets with at least two selections, all with valid odds.
    """
    priced_markets = (
        book.selections.join(_singles_per_selection(book), "selection_id", "left")
        .groupBy("market_id")
        .agg(
            F.count("*").alias("selections"),
            F.bool_and(F.col("odds").between(MIN_ODDS, MAX_ODDS)).alias("valid"),
            (F.sum(implied_probability("odds")) - 1).alias("overround"),
            F.sum("stake_cents").alias("stake_cents"),
            F.sum("ggr_cents").alias("ggr_cents"),
        )
        .where("valid AND selections >= 2")
    )
    return (
        priced_markets.join(book.markets, "market_id")
        .groupBy("market_type")
        .agg(
            F.count("*").alias("priced_markets"),
            F.expr("100 * avg(overround)").alias("avg_overround_pct"),
            money_sum("stake_cents").alias("single_stakes"),
            F.expr("100 * try_divide(sum(ggr_cents), sum(stake_cents))").alias(
                "single_hold_pct"
            ),
        )
    )


def open_bets(book: Sportsbook) -> DataFrame:
    """Return bets whose rows are all pending, deduplicated to the highest potential payout."""
    is_pending = F.col("status") == "pending"
    pending_bets = (
        book.bets.where(is_pending)
        .groupBy("bet_id")
        .agg(F.max(F.struct("potential_payout", "stake", "currency")).alias("bet"))
        .select("bet_id", "bet.*")
    )
    return anti_join_ids(pending_bets, book.bets.where(~is_pending), "bet_id")


def open_liability(book: Sportsbook) -> DataFrame:
    """Sum open bets' potential payouts per unresolved selection and currency, ranked per market.

    An accumulator counts in full towards each of its unresolved legs.
    """
    open_selections = book.selections.where("result IS NULL").select(
        "selection_id", "market_id"
    )
    bets = materialise(open_bets(book))
    liability = (
        join_dimension(
            book.bet_selections.select("bet_id", "selection_id"), bets, "bet_id"
        )
        .distinct()
        .groupBy("selection_id", "currency")
        .agg(
            F.count("*").alias("open_bets"),
            money_sum(to_cents("stake")).alias("open_stakes"),
            money_sum(to_cents("potential_payout")).alias("potential_payouts"),
        )
        .join(open_selections, "selection_id")
        .withColumns({"book_result": -F.col("potential_payouts"), "one": F.lit(1)})
    )
    return with_weight_below(
        liability, ["market_id", "currency"], "book_result", "one"
    ).select(
        "selection_id",
        "currency",
        "market_id",
        "open_bets",
        "open_stakes",
        "potential_payouts",
        (F.col("weight_below") + 1).cast("int").alias("market_rank"),
    )
