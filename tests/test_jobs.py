"""Tests for the scheduled jobs, from export to stored results, and their CLI."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.builders import make_sportsbook, table
from tests.support import assert_rows_equal, sample_dir, collect_stage_metrics
from wagerlake import cli
from wagerlake.plans import incremental, marts, weekly
from wagerlake.plans.daily import run_daily
from wagerlake.plans.load import load_export
from wagerlake.quality.gate import QualityGateError
from wagerlake.sources.schema import BET_FEED, BETS, WALLET_TRANSACTIONS
from wagerlake.sources.sportsbook import read_table
from wagerlake.sources.warehouse import StoredTable
from wagerlake.streaming.launch import STREAMS

RUN_DATE = date(2024, 1, 7)
CHECKED_AT = datetime(2024, 1, 8)

# A synthetic export with one player and one lost bet.
EXPORT = {
    "users": "user_id,registration_ts\n1,2024-01-01 09:00:00\n",
    "bets": "bet_id,user_id,stake,status,placed_ts,settled_ts\n1,1,40,lost,2024-01-02,2024-01-03\n",
    "selections": "selection_id,odds\n1,2.5\n",
    "transactions": "transaction_id,user_id,type,status\n1,1,deposit,completed\n",
    "experiment_assignments": "id,experiment_id,variant\n1,1,control\n2,1,treatment\n",
}
INVALID_BET_ROW = "1,1,-5,lost,2024-01-02,2024-01-03\n"


@pytest.fixture
def export(tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for name, text in EXPORT.items():
        (export_dir / f"{name}.csv").write_text(text)
    return export_dir


@pytest.fixture
def daily(spark, export, warehouse):
    def run(**options):
        return run_daily(
            spark, str(export), warehouse.path, RUN_DATE, CHECKED_AT, **options
        )

    return run


def list_mart_files(warehouse):
    return sorted(Path(warehouse.path).glob("mart_*/**/*"))


def test_daily_run_stores_marts_and_reports(spark, daily, warehouse):
    result = daily()
    scorecard_df = result.scorecard.select("kpi", "value")
    assert_rows_equal(
        scorecard_df, [("GGR (30d)", 40.0), ("Hold %", 100.0), ("Avg DAP", 1.0)]
    )
    row_counts = dict(result.row_counts.collect())
    assert (
        row_counts["experiment_assignments"] == 2
        and row_counts.keys() >= marts.MARTS.keys()
    )
    for mart, view in marts.MARTS.items():
        assert_rows_equal(
            warehouse.table(mart).read(), spark.sql(f"SELECT * FROM {view}").collect()
        )


def test_invalid_export_leaves_marts_unchanged_until_corrected(
    daily, export, warehouse
):
    daily()
    files_before = list_mart_files(warehouse)
    steps = []
    (export / "bets.csv").write_text(EXPORT["bets"] + INVALID_BET_ROW)
    for _ in range(2):
        with pytest.raises(
            QualityGateError, match="no_negative_stakes, no_duplicate_bets"
        ):
            daily(on_step=steps.append)
    assert steps == ["load", "quality"] and list_mart_files(warehouse) == files_before

    (export / "bets.csv").write_text(
        EXPORT["bets"] + "2,1,5,lost,2024-01-02,2024-01-03\n"
    )
    daily()
    assert warehouse.table("mart_daily_ggr").read().first().ggr == 45


def test_load_step_reads_each_exported_row_once(spark, daily, export, warehouse):
    num_legs = 5000
    (export / "bet_selections.csv").write_text("id\n" + "1\n" * num_legs)
    (export / "bets.csv").write_text(EXPORT["bets"] + INVALID_BET_ROW)

    def run_until_gate():
        with pytest.raises(QualityGateError):
            daily()

    assert (
        num_legs
        <= sum(
            stage.inputRecords()
            for stage in collect_stage_metrics(spark, run_until_gate)
        )
        < 2 * num_legs
    )
    assert (
        dict(warehouse.table("table_row_counts").read().collect())["bet_selections"]
        == num_legs
    )


@pytest.mark.parametrize("bets", ["", "1,1\n1,1\n,\n"])
def test_row_counts_include_invalid_rows_and_tables_from_previous_attempt(
    daily, export, warehouse, monkeypatch, bets
):
    def interrupt_before_users_and_bets(
        stored_table, *args, original_replace=StoredTable.replace, **kwargs
    ):
        if stored_table.path.endswith(("/users", "/bets")):
            raise KeyboardInterrupt
        original_replace(stored_table, *args, **kwargs)

    def interrupt_after_load(step):
        if step == "quality":
            raise KeyboardInterrupt

    (export / "bets.csv").write_text("bet_id,user_id\n" + bets)
    (export / "users.csv").write_text("")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "replace", interrupt_before_users_and_bets)
        daily()
    with pytest.raises(KeyboardInterrupt):
        daily(on_step=interrupt_after_load)
    first_attempt_counts = [
        ("selections", 1),
        ("wallet_transactions", 1),
        ("experiment_assignments", 2),
    ]
    assert_rows_equal(
        warehouse.table("table_row_counts").read(),
        [("users", 0), ("bets", bets.count("\n")), *first_attempt_counts],
    )


def test_interrupted_run_resumes_with_remaining_steps(daily, warehouse):
    def interrupt(step):
        if step in ("mart_player_rfm", "mart_acquisition_funnel"):
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        daily(on_step=interrupt)
    assert [warehouse.table(mart).exists() for mart in marts.MARTS] == [
        True,
        False,
        False,
    ]

    steps = []
    assert daily(on_step=steps.append).scorecard.count() == 3
    assert not {"load", "quality", "mart_daily_ggr"} & set(steps)
    assert [warehouse.table(mart).read().count() for mart in marts.MARTS] == [1, 1, 1]


def test_retry_rechecks_future_settlements_against_current_time(
    spark, export, warehouse
):
    (export / "bets.csv").write_text(
        EXPORT["bets"] + "2,1,5,lost,2024-01-02,2999-01-01\n"
    )
    steps = []
    for _ in range(2):
        with pytest.raises(QualityGateError, match="no_future_settled_dates"):
            run_daily(
                spark, str(export), warehouse.path, RUN_DATE, on_step=steps.append
            )
    assert steps == ["load", "quality", "quality"]


def test_empty_export_directory_raises(spark, tmp_path, warehouse):
    with pytest.raises(FileNotFoundError, match="no exported table"):
        run_daily(spark, str(tmp_path), warehouse.path, RUN_DATE)


def test_refresh_fully_overwrites_views_and_marts(spark, warehouse):
    marts.refresh_marts(
        make_sportsbook(spark, bets=table("user_id", (1,), (2,))), warehouse
    )
    totals_df = marts.refresh_marts(
        make_sportsbook(spark, bets=table("user_id stake", (3, 7))), warehouse
    )
    assert_rows_equal(
        totals_df.where("relation_name LIKE '%rfm'"),
        [("v_rfm", 1, 7), ("mart_player_rfm", 1, 7)],
    )
    assert spark.sql("SELECT user_id FROM v_player_activity").collect() == [(3,)]


def test_failed_weekly_report_can_be_retried_individually(spark, warehouse):
    book = make_sportsbook(
        spark, users=[{}], bets=table("status settled_ts", ("lost", "2024-01-02"))
    )
    with pytest.raises(FileNotFoundError, match="mart_player_rfm"):
        weekly.run_weekly(book, warehouse, RUN_DATE)
    written_paths = sorted(Path(warehouse.path).glob("weekly/2024-01-07/*/[0-9]*"))
    assert [path.parent.name for path in written_paths] == ["arpu", "ggr", "retention"]

    marts.store_marts(book, warehouse)
    assert_rows_equal(
        weekly.run_weekly(book, warehouse, RUN_DATE, ["rfm"]), [("rfm", "players", 1.0)]
    )
    assert len(list(Path(warehouse.path).glob("weekly/2024-01-07/*/[0-9]*"))) == 4


def test_deliveries_are_idempotent_and_write_only_affected_dates(spark, warehouse):
    def deliver(delivery_number, *days):
        bets = [{"status": "lost", "settled_ts": f"2024-01-0{day}"} for day in days]
        delivery = make_sportsbook(spark, users=[{}], bets=bets)
        return incremental.apply_delivery(warehouse, delivery, delivery_number)

    assert [deliver(1, 1, 2), deliver(2, 2, 3), deliver(1, 1, 2)] == [True, True, False]
    mart = incremental.revenue_mart(warehouse)
    daily_df = mart.read().selectExpr(
        "day(settlement_date)", "settled_bets", "ggr", "last_delivery"
    )
    assert_rows_equal(daily_df, [(1, 1, 10, 1), (2, 2, 20, 2), (3, 1, 10, 2)])
    assert spark.read.parquet(f"{mart.path}/*delivery-2*").count() == 2


def test_cli_runs_each_job(spark, export, warehouse, capsys):
    def run_cli(*args):
        return cli.main([*args, "--warehouse", warehouse.path]), capsys.readouterr().out

    daily_args = ("daily", "--export", str(export), "--date", "2024-01-07")
    (export / "bets.csv").write_text(EXPORT["bets"] + INVALID_BET_ROW)
    (export / "experiments.csv").write_text(
        "experiment_id,name,metric,status\n1,x,ggr,running\n"
    )
    assert run_cli(*daily_args) == (1, "")
    for args, expected_text in [
        ((*daily_args, "--report-only"), "GGR (30d)|35.0"),
        (("weekly", "--date", "2024-01-07"), "2024-01-02"),
        (("monitor",), "two-proportion z-test"),
        (
            ("quarantine", "--checked-at", "2024-01-08"),
            "no_negative_stakes,no_duplicate_bets",
        ),
        (
            ("merge-feed", "--lines", f"{sample_dir('sf0.001')}/bet_feed.parquet"),
            "inserted",
        ),
        (("deliver", "--bets", str(export / "bets.csv"), "--number", "7"), "35.00|7"),
        (
            ("restate", "--lines", f"{sample_dir('sf0.001')}/bet_feed.parquet"),
            "ggr_change",
        ),
        (("enrol", "--at", "2024-01-08"), "control"),
        (("export-players", "--at", "2024-01-08"), "rfm_segments"),
        (
            (
                "sql",
                "SELECT ggr FROM v_daily_ggr JOIN mart_player_rfm ON ggr = monetary",
            ),
            "35.00",
        ),
    ]:
        exit_code, output = run_cli(*args)
        assert exit_code == 0 and expected_text in output


@pytest.mark.parametrize("name", STREAMS)
def test_cli_stream_processes_available_data(
    spark, odd_dir, warehouse, tmp_path, capsys, name
):
    load_export(warehouse, odd_dir)
    for spec in (BETS, BET_FEED, WALLET_TRANSACTIONS):
        read_table(spark, odd_dir, spec).write.parquet(f"{tmp_path}/{spec.name}")
    path_args = ["--landing", str(tmp_path), "--warehouse", warehouse.path]
    assert cli.main(["stream", name, *path_args]) == 0
    assert capsys.readouterr().out.count("|\n") > 2


def test_cli_writes_report_for_date_range(spark, tmp_path):
    output_path = str(tmp_path / "players")
    date_args = ["--first-day", "2024-03-01", "--date", "2024-03-10"]
    path_args = ["--data", sample_dir(), "--output", output_path]
    assert cli.main(["report", "dap_report", *path_args, *date_args]) == 0
    assert spark.read.parquet(output_path).count() == 10
