"""Tests for physical plans when, as on a cluster, growing tables are too large to broadcast."""

import re
from datetime import datetime

import pytest

from tests.support import physical_plan, sample_dir
from wagerlake import Period, Sportsbook
from wagerlake.functions.periods import ALL_TIME
from wagerlake.operators import markets, sports
from wagerlake.operators.legs import restrict_to_bets, selections_with_sport
from wagerlake.queries import reports

pytestmark = pytest.mark.usefixtures("without_broadcasts")

AS_OF = datetime(2024, 7, 1)


def get_report_plan(spark, name):
    return physical_plan(reports()[name](spark, sample_dir()))


def find_table_scans(plan, table_name):
    return [node for node in plan.split("\n\n") if f"/{table_name}.parquet" in node]


@pytest.mark.parametrize(
    "name",
    [
        "daily_ggr",
        "ggr_cube",
        "player_ltv",
        "retention_cohorts",
        "rolling_active_players",
        "player_daily_balance",
        "bet_volume_by_sport",
        "sport_performance",
        "sport_ggr_allocated",
        "hold_vs_overround",
        "settlement_audit",
        "ab_analyse",
        "ab_exposed_adjusted_lift",
    ],
)
def test_final_plan_scans_large_tables_once_and_uses_equi_joins(spark, name):
    plan = get_report_plan(spark, name)
    assert (
        len(find_table_scans(plan, "bets")) == 1
        and len(find_table_scans(plan, "bet_selections")) <= 1
    )
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange|Python|Pandas", plan)


def with_scan_counter(df):
    """Return an instrumented DataFrame and a function giving its scan count across all jobs so far."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / df.count()


@pytest.mark.parametrize(
    "report, when",
    [
        (sports.bet_volume_by_sport, ALL_TIME),
        (sports.sport_performance, AS_OF),
        (markets.market_hold, ALL_TIME),
    ],
)
def test_leg_report_scans_once_to_build_and_once_to_execute(spark, report, when):
    book = Sportsbook.from_parquet(spark, sample_dir())
    (bets_df, bet_scan_count), (legs_df, leg_scan_count) = with_scan_counter(
        book.bets
    ), with_scan_counter(book.bet_selections)
    result_df = report(book.replacing(bets=bets_df, bet_selections=legs_df), when)
    assert (bet_scan_count(), leg_scan_count()) == (1, 1)
    assert result_df.collect()
    assert (bet_scan_count(), leg_scan_count()) == (2, 2)


def test_markets_and_selections_are_sampled_for_hot_keys_once(spark):
    book = Sportsbook.from_parquet(spark, sample_dir())
    markets_df, market_scan_count = with_scan_counter(book.markets)
    selections_df, selection_scan_count = with_scan_counter(book.selections)
    book = book.replacing(markets=markets_df, selections=selections_df)
    for _ in range(2):
        selections_with_sport(book, "sport")
    assert (market_scan_count(), selection_scan_count()) == (1, 1)


def test_legs_are_pruned_to_recently_settled_bets_without_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    book = Sportsbook.from_parquet(spark, sample_dir())
    settled_df = book.settled_in(Period.trailing(AS_OF, sports.RECENT_DAYS))
    expected_count = book.bet_selections.join(settled_df, "bet_id", "left_semi").count()
    legs_df = restrict_to_bets(book, settled_df).bet_selections
    assert 0 < legs_df.count() == expected_count < book.bet_selections.count() / 2
    assert "hashpartitioning" not in physical_plan(legs_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    (bets_scan,) = find_table_scans(get_report_plan(spark, "daily_ggr"), "bets")
    assert (
        "In(status, [lost,won])" in bets_scan
        and "GreaterThanOrEqual(settled_ts" in bets_scan
    )
    assert "placed_ts" not in bets_scan and "potential_payout" not in bets_scan


def test_recent_bet_id_range_is_pushed_down_to_legs_scan(spark):
    (legs_scan,) = find_table_scans(
        get_report_plan(spark, "top_competitions"), "bet_selections"
    )
    assert "GreaterThanOrEqual(bet_id" in legs_scan


def test_metric_scans_only_required_fact_tables(spark):
    assert not find_table_scans(
        get_report_plan(spark, "metric_first_deposit_rate"), "bets"
    )
    assert not find_table_scans(
        get_report_plan(spark, "metric_ggr"), "wallet_transactions"
    )


def test_quality_gate_scans_bets_twice_for_six_checks(spark):
    assert len(find_table_scans(get_report_plan(spark, "quality_gate"), "bets")) == 2
