"""Tests for revenue, retention and churn against hand-calculated results for seven bets."""

from datetime import date, datetime

import pytest

from tests.builders import make_sportsbook, table
from tests.support import assert_rows_equal
from wagerlake import Period
from wagerlake.operators import engagement, kpis, retention, revenue, segments
from wagerlake.plans import weekly

NEW_YEAR = date(2024, 1, 1)
SECOND = date(2024, 1, 2)
QUARTER = Period.days(NEW_YEAR, date(2024, 3, 31))


@pytest.fixture(scope="module")
def book(spark):
    """A sportsbook where users 1 to 3 have accounts and user 99 is missing from the users table."""
    bets = table(
        "user_id stake actual_payout status placed_ts settled_ts",
        (1, 100, 0, "lost", "2024-01-01 10:00", "2024-01-01 12:00"),
        (1, 50, 120, "won", "2024-01-02 10:00", "2024-01-02 12:00"),
        (2, 40, None, "lost", "2024-01-01 11:00", "2024-01-01 23:59"),
        (2, 10, None, "pending", "2024-01-08 09:00", None),
        (1, 20, 15, "cashed_out", "2024-01-31 09:00", "2024-01-31 10:00"),
        (1, 30, 0, "lost", "2024-02-29 23:00", "2024-03-01 01:00"),
        (99, 60, 0, "lost", "2024-01-01 08:00", "2024-01-01 09:00"),
    )
    return make_sportsbook(spark, bets=bets, users=[{}, {}, {}])


def test_daily_ggr_excludes_unknown_players_by_default(book):
    assert_rows_equal(
        revenue.daily_ggr(book, Period.days(NEW_YEAR, SECOND)),
        [
            (NEW_YEAR, "EUR", 2, 140, 0, 140, 100.0),
            (SECOND, "EUR", 1, 50, 120, -70, -140.0),
        ],
    )
    assert_rows_equal(
        revenue.daily_ggr(
            book, Period.between(NEW_YEAR, SECOND), known_players_only=False
        ),
        [(NEW_YEAR, "EUR", 3, 200, 0, 200, 100.0)],
    )


def test_arpu_requires_both_settlements_and_placements(book):
    assert_rows_equal(revenue.monthly_arpu(book, QUARTER), [("2024-01", 3, 70, 23.33)])
    assert_rows_equal(
        revenue.monthly_arpu(book, known_players_only=False),
        [("2024-01", 3, 130, 43.33)],
    )


def test_lifetime_value_is_null_without_settled_bets(book):
    ltv_df = revenue.player_ltv(book, date(2024, 1, 8))
    assert_rows_equal(
        ltv_df.select(
            "user_id", "total_bets", "total_staked", "lifetime_ggr", "daily_ggr_rate"
        ),
        [(1, 3, 180, 60, 8.57), (2, 1, 40, 40, 5.71), (3, 0, None, None, None)],
    )


def test_retention_counts_activity_on_exact_day(book):
    cohorts_df = retention.retention_cohorts(book, QUARTER)
    assert_rows_equal(cohorts_df, [(NEW_YEAR, 3, 1, 1, 1, 33.3, 33.3, 33.3)])


def test_cohorts_include_returning_players_unless_first_ever_is_set(book):
    period = Period.since(SECOND)
    cohorts_df = retention.retention_cohorts(book, period).select(
        "cohort_date", "cohort_size"
    )
    assert_rows_equal(cohorts_df, [(SECOND, 1), (date(2024, 1, 8), 1)])
    assert retention.retention_cohorts(book, period, first_ever=True).isEmpty()


def test_monthly_churn_and_churn_by_lapse(book):
    assert_rows_equal(
        retention.monthly_churn(book),
        [("2024-02", 1, 1, 0, 0.0), (None, 0, 3, 3, 100.0)],
    )
    assert_rows_equal(
        retention.monthly_churn_by_lapse(book), [("2024-02", 1, 3, 2, 66.7)]
    )


def test_scorecard_weights_hold_by_stake_and_rounds_half_to_even(book):
    assert_rows_equal(
        kpis.scorecard(book, date(2024, 1, 31)),
        [
            ("GGR (30d)", 70.0, "currency", None),
            ("Hold %", 36.84, "pct", 6.0),
            ("Avg DAP", 2.0, "count", None),
        ],
    )
    assert kpis.scorecard(book, date(2024, 2, 29)).isEmpty()


def test_weekly_hold_is_an_unweighted_mean(book):
    report_df = weekly.revenue_report(book, date(2024, 1, 8))
    assert_rows_equal(report_df.select("total_ggr", "avg_hold_pct"), [(70, -20.0)] * 2)


def test_custom_catalogue_overrides_kpi_targets(spark, book):
    catalogue_df = kpis.kpi_catalogue(spark).replace(30.0, 34.0, "target")
    meets_target = dict(
        kpis.kpi_vs_target(book, QUARTER, catalogue_df)
        .select("name", "meets_target")
        .collect()
    )
    assert (
        meets_target["day1_retention"],
        meets_target["day7_retention"],
        meets_target["dap"],
    ) == (False, True, None)


def test_weekly_active_players_uses_iso_week_year(spark):
    bets = table(
        "user_id placed_ts", (1, "2024-12-31"), (2, "2025-01-05"), (None, "2023-01-01")
    )
    assert_rows_equal(
        engagement.weekly_active_players(make_sportsbook(spark, bets=bets)),
        [(202252, date(2023, 1, 1), 0), (202501, date(2024, 12, 31), 2)],
    )


def test_top_player_is_in_champions_segment_only_with_best_is_high(spark):
    bets = [
        {"user_id": n, "placed_ts": f"2024-01-0{n}"}
        for n in range(1, 6)
        for _ in range(n)
    ]

    def get_top_player_rfm(**options):
        scored_df = segments.rfm_segments(
            make_sportsbook(spark, bets=bets), datetime(2024, 2, 1), **options
        )
        return tuple(
            scored_df.where("user_id = 5").select("rfm_total", "segment").first()
        )

    assert get_top_player_rfm() == (3, "Churned")
    assert get_top_player_rfm(best_is_high=True) == (15, "Champions")
