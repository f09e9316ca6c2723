"""Tests that bet-level stages scale their partition count with input, keeping task size bounded."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import make_sportsbook, table
from tests.support import assert_rows_equal, physical_plan
from wagerlake.core.joins import repartition_by_key, shuffle_partitions
from wagerlake.operators import markets, players, sports
from wagerlake.quality.settlement import settlement_audit

FEW, MANY = 3000, 12_000


@pytest.fixture
def book_of(spark, without_broadcasts, settings):
    """Return a factory for a sportsbook where one player deposits 50 and loses 30, N times each."""
    settings({"spark.sql.files.maxPartitionBytes": "40k"})
    bet = (1, "EUR", "accumulator", 30, "lost", "2024-01-01", "2024-01-02")
    deposit = (1, "EUR", "deposit", 50, "completed", "2024-01-01")
    book = make_sportsbook(
        spark,
        users=table("user_id", (1,)),
        sports=table("name", ("Bandy",)),
        competitions=table("sport_id", (1,)),
        sport_events=table("competition_id actual_start", (1, "2023-12-31")),
        markets=table("event_id market_type", (1, "1x2")),
        selections=table("market_id result", (1, "win"), (1, "void")),
        bets=table("user_id currency bet_type stake status placed_ts settled_ts", bet),
        bet_selections=table("selection_id", (1,), (2,), (2,)),
        wallet_transactions=table(
            "user_id currency type amount status completed_ts", deposit
        ),
    )

    def make_book(num_bets):
        def replicate_rows(df, key):
            return spark.range(num_bets).toDF(key).crossJoin(F.broadcast(df.drop(key)))

        return book.replacing(
            bets=replicate_rows(book.bets, "bet_id"),
            bet_selections=replicate_rows(book.bet_selections, "bet_id"),
            wallet_transactions=replicate_rows(
                book.wallet_transactions, "transaction_id"
            ),
        )

    return make_book


@pytest.fixture(params=["even", "hot"])
def wide_book_of(request, spark, book_of):
    """Like ``book_of``, but events, markets and selections also scale with the number of bets.

    Every bet has two legs that match a selection and one that does not. In the "hot" case, all
    bets share one selection, which skews the join key.
    """

    def make_wide_book(num_bets):
        book = book_of(num_bets)
        ids = spark.range(num_bets + 1)
        second_selection = num_bets if request.param == "hot" else "id + 1"
        legs_expr = f"explode(array(id, {second_selection}, -1 - id)) AS selection_id"
        event_template = F.broadcast(book.sport_events.drop("event_id"))
        return book.replacing(
            sport_events=ids.toDF("event_id").crossJoin(event_template),
            markets=ids.selectExpr(
                "id AS market_id", "id AS event_id", "'1x2' AS market_type"
            ),
            selections=ids.selectExpr("id AS selection_id", "id DIV 2 AS market_id"),
            bet_selections=spark.range(num_bets).selectExpr("id AS bet_id", legs_expr),
        )

    return make_wide_book


def assert_partitions_scale_with_input(report, book_of, key="bet_id"):
    """Assert that all shuffles on ``key`` share an explicit partition count that scales with input."""

    def get_rows_per_partition(num_rows):
        plan = physical_plan(report(book_of(num_rows)))
        shuffles = re.findall(
            rf"hashpartitioning\({key}#\w+, (?:_salt#\w+, )?(\d+)\), (\w+)", plan
        )
        assert "REPARTITION_BY_NUM" in {origin for _, origin in shuffles}
        (num_partitions,) = {int(num_partitions) for num_partitions, _ in shuffles}
        return num_rows / num_partitions

    assert get_rows_per_partition(MANY) < 1.2 * get_rows_per_partition(FEW)


def test_input_of_unknown_size_uses_all_shuffle_partitions(spark):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(zip(range(50)), 1), "id bigint"
    )
    assert repartition_by_key(
        df, "id", skew_of=df
    ).rdd.getNumPartitions() == shuffle_partitions(spark)


def test_settlement_audit_partitions_scale_with_input(book_of):
    assert_partitions_scale_with_input(settlement_audit, book_of)
    assert_rows_equal(
        settlement_audit(book_of(FEW)),
        [(bet_id, "lost", "won", 2, 0) for bet_id in range(FEW)],
    )


def test_player_profile_partitions_scale_with_input(book_of):
    assert_partitions_scale_with_input(players.player_profiles, book_of)
    assert_partitions_scale_with_input(
        players.player_profiles, book_of, "transaction_id"
    )
    expected_row = (1, FEW, 1, date(2024, 1, 1), 30 * FEW, 50 * FEW, 0, "Bandy")
    assert_rows_equal(players.player_profiles(book_of(FEW)), [expected_row])


def test_market_ggr_partitions_scale_with_input(book_of):
    assert_partitions_scale_with_input(markets.market_ggr_allocated, book_of)
    expected_row = ("2024-01", "EUR", "1x2", FEW, 30 * FEW, 30 * FEW)
    assert_rows_equal(markets.market_ggr_allocated(book_of(FEW)), [expected_row])


def test_in_play_share_partitions_scale_with_input(book_of):
    assert_partitions_scale_with_input(sports.in_play_by_start_time, book_of)
    expected_row = ("2024-01", "Bandy", 2 * FEW, 2 * FEW, 100.0)
    assert_rows_equal(sports.in_play_by_start_time(book_of(FEW)), [expected_row])


def test_daily_balance_partitions_scale_with_input(book_of):
    assert_partitions_scale_with_input(players.player_daily_balance, book_of)
    assert_partitions_scale_with_input(
        players.player_daily_balance, book_of, "transaction_id"
    )
    changes = [(date(2024, 1, 1), 20 * FEW), (date(2024, 1, 2), 0)]
    balances = [(1, "EUR", day, change, 20 * FEW) for day, change in changes]
    assert_rows_equal(players.player_daily_balance(book_of(FEW)), balances)


def test_sport_ggr_partitions_scale_with_input(book_of):
    assert_partitions_scale_with_input(sports.sport_ggr_allocated, book_of)
    expected_row = ("2024-01", "EUR", "Bandy", FEW, 30 * FEW, 30 * FEW)
    assert_rows_equal(sports.sport_ggr_allocated(book_of(FEW)), [expected_row])


def test_leg_to_market_join_partitions_scale_with_input(wide_book_of):
    assert_partitions_scale_with_input(
        markets.market_ggr_allocated, wide_book_of, "selection_id"
    )
    assert_partitions_scale_with_input(
        markets.market_ggr_allocated, wide_book_of, "market_id"
    )
    matched = ("2024-01", "EUR", "1x2", 2 * FEW / 3, 20.0 * FEW, 20.0 * FEW)
    unmatched = ("2024-01", "EUR", None, FEW / 3, 10.0 * FEW, 10.0 * FEW)
    assert_rows_equal(
        markets.market_ggr_allocated(wide_book_of(FEW)), [matched, unmatched]
    )


def test_leg_to_sport_join_partitions_scale_with_input(wide_book_of):
    for key in ("event_id", "competition_id", "market_id", "selection_id"):
        assert_partitions_scale_with_input(
            sports.sport_ggr_allocated, wide_book_of, key
        )
    matched = ("2024-01", "EUR", "Bandy", 2 * FEW / 3, 20.0 * FEW, 20.0 * FEW)
    unmatched = ("2024-01", "EUR", None, FEW / 3, 10.0 * FEW, 10.0 * FEW)
    assert_rows_equal(
        sports.sport_ggr_allocated(wide_book_of(FEW)), [matched, unmatched]
    )
