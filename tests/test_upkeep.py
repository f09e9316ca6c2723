"""Tests for jobs that update stored results as new data arrives. Feed lines are synthetic."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe, make_sportsbook
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, physical_plan, sample_dir
from wagerlake import cli
from wagerlake.operators.revenue import daily_ggr
from wagerlake.plans import feed, marts
from wagerlake.plans.enrolment import enrol_players
from wagerlake.plans.player_reports import export_player_reports
from wagerlake.plans.restatement import RestatedRevenue
from wagerlake.sources.csv_files import read_csv
from wagerlake.sources.live_tables import LiveTables
from wagerlake.sources.schema import BET_FEED, BETS, USERS
from wagerlake.sources.warehouse import StoredTable
from wagerlake.streaming import launch
from wagerlake.streaming.runner import Runner
from wagerlake.streaming.touched import (
    build_day_range_predicate,
    build_id_range_filter,
    cluster_by_id,
)

NOW = datetime(2024, 1, 8)


@pytest.mark.parametrize("broadcast_limit", ["-1", "100", "10m"])
def test_views_reflect_appends_without_republishing(
    spark, settings, tmp_path, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    tables = LiveTables.open(spark, str(tmp_path))
    for user_id in (1, 2, 3):
        day = f"2024-01-0{user_id}"
        bets = make_dataframe(
            spark, BETS, [{"user_id": user_id, "status": "lost", "settled_ts": day}]
        )
        tables.append(
            "users",
            make_dataframe(
                spark, USERS, [{"user_id": user_id, "registration_ts": day}]
            ),
        )
        if user_id < 3:
            tables.append("bets", bets)
        else:
            bets.write.parquet(f"{tmp_path}/bets.parquet", mode="append")
            tables.refresh()
        if user_id == 1:
            marts.publish_views(tables.sportsbook())
        assert [spark.table(view).count() for view in marts.VIEWS] == [user_id] * 5
    assert_rows_equal(
        spark.sql("SELECT user_id, f_score FROM v_rfm"), [(1, 1), (2, 2), (3, 3)]
    )


def test_correction_restates_revenue_exactly_once_after_interruption(
    spark, warehouse, monkeypatch
):
    def make_corrections(*days):
        line = "1,1,single,10,20,{0},won,2024-01-01 10:00:00,2024-01-0{0} 10:00:00,EUR"
        rows = [
            {"landed_ts": f"2024-02-0{day}", "line": line.format(day)} for day in days
        ]
        return make_dataframe(spark, BET_FEED, rows)

    def interrupt_bets_upsert(table, df, upsert=StoredTable.upsert):
        if table.key == ("bet_id",):
            raise KeyboardInterrupt
        upsert(table, df)

    book = make_sportsbook(
        spark, users=[{}], bets=[{"status": "lost", "settled_ts": "2024-01-02"}]
    )
    revenue = RestatedRevenue(book, warehouse)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "upsert", interrupt_bets_upsert)
        revenue.apply(make_corrections(3))
    revenue.apply(make_corrections(3, 4))
    revenue.apply(make_corrections(3))

    journal_columns = (
        "day(landed_ts)",
        "day(settlement_date)",
        "settled_bets",
        "ggr",
        "ggr_change",
    )
    assert_rows_equal(
        revenue.journal().selectExpr(*journal_columns),
        [(3, 2, 0, 0, -10), (3, 3, 1, 7, 7), (4, 3, 0, 0, -7), (4, 4, 1, 6, 6)],
    )
    assert_rows_equal(
        revenue.mart(), daily_ggr(book.replacing(bets=revenue.current_bets())).collect()
    )


def test_enrolment_is_balanced_independent_and_preserves_assignments(spark, warehouse):
    book = make_sportsbook(
        spark,
        users=[{}] * 2000 + [{"status": "closed"}],
        experiments=[{"status": status} for status in ("running", "running", "paused")],
        experiment_assignments=[
            {"id": 7, "variant": "kept"},
            {"id": 9},
            {"user_id": -1},
        ],
    )
    rows = enrol_players(book, warehouse, NOW).collect()
    assert len(rows) == len({row.id for row in rows}) == 4001
    assert {row.id: row.variant for row in rows if not row.is_new} == {
        7: "kept",
        3: "control",
    }
    variants = {row[:2]: row.variant for row in rows}
    pair_counts = Counter(
        (variants[1, user_id], variants[2, user_id]) for user_id in range(2, 2001)
    )
    assert len(pair_counts) == 4 and all(
        440 < count < 560 for count in pair_counts.values()
    )
    assert_rows_equal(enrol_players(book, warehouse, datetime(2025, 1, 1)), rows)


def test_export_replaces_previous_export_and_preserves_edge_case_text(spark, warehouse):
    export_player_reports(make_sportsbook(spark, users=[{}] * 50), warehouse, NOW)
    names = [name for name in EDGE_CASE_TEXTS if name]
    book = make_sportsbook(spark, users=[{"username": name} for name in names])
    assert export_player_reports(book, warehouse, NOW).count() == len(names)
    latest_export = max(Path(warehouse.path).glob("exports/player_ltv/0*"))
    assert_rows_equal(
        read_csv(spark, str(latest_export)).select("username"), zip(names)
    )


def test_each_full_load_seeds_current_bets_once(spark, warehouse):
    for load_id, num_bets, expected_count in [
        ("load-1", 1, 1),
        ("load-1", 2, 1),
        ("load-2", 3, 3),
    ]:
        feed.seed_current_bets(
            warehouse, make_dataframe(spark, BETS, [{}] * num_bets), load_id
        )
        assert feed.current_bets_table(warehouse).read().count() == expected_count


def test_late_row_adds_only_its_own_day_to_range_predicate(spark):
    batch_df = spark.tvf.explode(F.lit([48 * 3 + 5, 48 * 90, 48 * 91])).toDF("id")
    filtered_df = spark.range(48 * 100).where(
        build_day_range_predicate(batch_df, F.col("id"), "id", "id")
    )
    assert_rows_equal(
        filtered_df,
        zip([*range(48 * 3 - 1, 48 * 4 + 1), *range(48 * 90 - 1, 48 * 92 + 1)]),
    )


def test_batch_with_late_id_scans_two_ranges_of_static_table(spark, without_broadcasts):
    static_df = cluster_by_id(spark.range(1_000_000), "id")
    batch_df = spark.tvf.explode(F.lit([6400, 960_000, 960_100])).toDF("id")
    filtered_df = static_df.transform(build_id_range_filter(batch_df, "id"))
    assert_rows_equal(filtered_df, zip([*range(6400, 6464), *range(960_000, 960_128)]))
    assert (
        "Or(And(GreaterThanOrEqual(id,6400),LessThanOrEqual(id,6463))"
        in physical_plan(filtered_df)
    )


def test_new_full_load_restarts_running_stream(spark, warehouse, monkeypatch):
    events = []

    def load_once(_timeout):
        warehouse.table("users").replace(make_dataframe(spark, USERS, [{}]), "only")
        return "stop" in events

    def fake_start_stream(*_):
        events.append("start")
        query = SimpleNamespace(
            awaitTermination=load_once, stop=lambda: events.append("stop")
        )
        return SimpleNamespace(query=query)

    monkeypatch.setattr(launch, "start_stream", fake_start_stream)
    launch.run_stream("daily-ggr", Runner(warehouse), "unused")
    assert events == ["start", "stop", "start"]


def test_cli_writes_untruncated_results(spark, warehouse, tmp_path):
    sql_args = ["sql", "SELECT * FROM range(500)", "--warehouse", warehouse.path]
    report_args = ["report", "ab_analyse", "--experiment", "10", "--data", sample_dir()]
    for args, expected_count in [(sql_args, 500), (report_args, 4)]:
        assert cli.main([*args, "--output", f"{tmp_path}/{expected_count}"]) == 0
        assert (
            spark.read.parquet(f"{tmp_path}/{expected_count}").count() == expected_count
        )
