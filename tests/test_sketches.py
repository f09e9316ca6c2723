"""Tests that compare sketch-based estimates with exact results."""

import itertools
from collections import defaultdict

import numpy as np
import pytest

from tests.builders import make_sportsbook, table
from tests.support import assert_rows_equal, load_competition_legs, database
from wagerlake.operators import sketches
from wagerlake.queries import players, trading


def test_small_audiences_are_counted_exactly(spark, data_dir):
    expected = database(data_dir).sql(
        """SELECT grain, date_trunc(grain, placed_ts)::DATE, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM bets)
           WHERE user_id IS NOT NULL GROUP BY ALL"""
    )
    assert_rows_equal(
        players.approx_active_players(spark, data_dir), expected.fetchall()
    )


def test_small_overlaps_are_counted_exactly(spark, data_dir):
    audiences = defaultdict(set)
    for user, competition, _ in load_competition_legs(data_dir):
        audiences[competition].add(user)
    assert_rows_equal(
        trading.approx_audience_overlap(spark, data_dir),
        [
            (a, b, len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
            for a, b in itertools.combinations(sorted(audiences), 2)
        ],
    )


@pytest.fixture(scope="module")
def crowded_book(spark):
    """Build two days and competitions with 150,000 players each and an overlap of 50,000."""
    df = spark.range(300_000).selectExpr(
        "id AS bet_id",
        "1 + id DIV 150000 AS selection_id",
        "id % 250000 AS user_id",
        "make_timestamp_ntz(2024, 1, int(selection_id), 0, 0, 0) AS placed_ts",
    )
    return make_sportsbook(
        spark,
        competitions=[{}, {}],
        sport_events=table("competition_id", (1,), (2,)),
        markets=table("event_id", (1,), (2,)),
        selections=table("market_id", (1,), (2,)),
    ).replacing(bets=df.drop("selection_id"), bet_selections=df)


def test_large_audience_estimates_are_accurate_and_ignore_duplicates_and_order(
    crowded_book,
):
    def estimate_player_counts(book):
        periods = sketches.active_players_from_sketches(
            sketches.daily_player_sketches(book)
        )
        return [
            row.players for row in periods.orderBy("grain", "period_start").collect()
        ]

    baseline = estimate_player_counts(crowded_book)
    assert baseline == pytest.approx([150_000, 150_000, 250_000, 250_000], rel=0.04)
    duplicated_bets = crowded_book.bets.union(crowded_book.bets).repartition(7)
    assert (
        estimate_player_counts(crowded_book.replacing(bets=duplicated_bets)) == baseline
    )
    assert len(sketches.daily_player_sketches(crowded_book).first().players) < 66_000


def test_large_overlap_estimates_are_within_tolerance(crowded_book):
    (pair,) = sketches.audience_overlap(crowded_book).collect()
    assert pair[2:] == pytest.approx((250_000, 50_000), abs=0.04 * 250_000)


def test_stake_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = database(data_dir).sql(
        """SELECT strftime(placed_ts, '%Y-%m'), currency, bet_type, list(stake)
           FROM bets GROUP BY ALL"""
    )
    stakes = {row[:3]: np.array(row[3]) for row in groups.fetchall()}
    rows = trading.approx_stake_quantiles(spark, data_dir).collect()
    assert len(rows) == len(stakes) * len(sketches.STAKE_PERCENTILES)
    for row in rows:
        group = stakes[row[:3]]
        assert row.bets == len(group) and row.stake_at_pct in group
        assert (group < row.stake_at_pct).sum() <= (row.pct + 0.5) / 100 * row.bets + 1
        assert (group <= row.stake_at_pct).sum() >= (row.pct - 0.5) / 100 * row.bets - 1


def test_approx_rfm_scores_match_percentile_ranks(spark, data_dir):
    scores = players.approx_rfm_scores(spark, data_dir).toPandas()
    tolerance = 0.01 + 1 / len(scores)
    for column, prefix in {
        "last_bet_date": "r",
        "frequency": "f",
        "monetary": "m",
    }.items():
        pct_rank = (scores[column].rank(method="min", ascending=False) - 1) / len(
            scores
        )
        lower, upper = (
            np.clip(1 + (pct_rank + err) * 5 // 1, 1, 5)
            for err in (-tolerance, tolerance)
        )
        assert scores[f"{prefix}_score"].between(lower, upper).all()
        assert scores.groupby(column)[f"{prefix}_score"].nunique().max() == 1
