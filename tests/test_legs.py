"""Tests for bet counts and stake allocation across bet legs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import make_sportsbook, table
from tests.support import assert_rows_equal
from wagerlake.functions.periods import ALL_TIME
from wagerlake.operators import markets, sports

AS_OF = datetime(2024, 1, 15)


@pytest.fixture(scope="module")
def book(spark):
    """One lost three-leg bet with a stake of 30: two legs on bandy and one on curling."""
    return make_sportsbook(
        spark,
        sports=table("name", ("Bandy",), ("Curling",)),
        competitions=table("sport_id", (1,), (2,)),
        sport_events=table("competition_id status", (1, "settled"), (2, "live")),
        markets=table("event_id", (1,), (2,)),
        selections=table("market_id", (1,), (1,), (2,)),
        bets=table("stake status settled_ts", (30, "lost", "2024-01-02")),
        bet_selections=table("selection_id", (1,), (2,), (3,)),
    )


def test_full_stake_is_attributed_to_each_leg_by_default(book):
    assert_rows_equal(
        sports.sport_performance(book, AS_OF),
        [("Bandy", 1, 2, 60, 60, 100.0, 30.0), ("Curling", 1, 1, 30, 30, 100.0, 30.0)],
    )
    assert_rows_equal(
        sports.live_prematch_split(book, AS_OF),
        [("in_play", 1, 30, 100.0), ("prematch", 2, 60, 200.0)],
    )


def test_allocation_reconciles_with_bet_totals(book):
    allocated_df = sports.sport_ggr_allocated(book).select(
        "sport", "bet_shares", "stakes"
    )
    assert_rows_equal(allocated_df, [("Bandy", 2 / 3, 20.0), ("Curling", 1 / 3, 10.0)])


@pytest.mark.parametrize(
    "report, when, column, stakes",
    [
        (sports.bet_volume_by_sport, ALL_TIME, "total_stakes", [10, 20]),
        (sports.sport_performance, AS_OF, "total_staked", [10, 20]),
        (sports.top_competitions, AS_OF, "total_staked", [10, 20]),
        (sports.live_prematch_split, AS_OF, "total_staked", [10, 20]),
        (markets.market_hold, ALL_TIME, "total_staked", [30]),
    ],
)
def test_each_report_supports_stake_allocation(book, report, when, column, stakes):
    assert (
        sorted(row[column] for row in report(book, when, allocate=True).collect())
        == stakes
    )


def test_duplicates_on_both_sides_are_counted_without_join_explosion(
    without_broadcasts, book
):
    num_copies = 200_000

    def duplicate_rows(df):
        return df.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), num_copies))
        ).drop("copy")

    duplicated_book = book.replacing(
        bets=duplicate_rows(book.bets),
        bet_selections=duplicate_rows(book.bet_selections),
    )
    num_pairs = 3 * num_copies**2
    assert markets.market_hold(duplicated_book).first().settled_bets == num_pairs
    assert (
        sum(
            row.bet_count
            for row in sports.bet_volume_by_sport(duplicated_book).collect()
        )
        == num_pairs
    )
    assert (
        sum(
            row.bet_count
            for row in sports.top_competitions(duplicated_book, AS_OF).collect()
        )
        == num_pairs
    )
    assert (
        sum(row.legs for row in sports.in_play_by_start_time(duplicated_book).collect())
        == 3
    )
    total_shares = sum(
        row.bet_shares for row in sports.sport_ggr_allocated(duplicated_book).collect()
    )
    assert total_shares == pytest.approx(num_copies)
