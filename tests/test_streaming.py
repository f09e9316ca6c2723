"""Tests for streaming jobs with late data, restarts between batches and mid-batch failures."""

import re
from datetime import date, datetime
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_arrow_table, make_dataframe, make_sportsbook, table
from tests.support import assert_rows_equal, physical_plan
from wagerlake.sources.schema import BET_FEED, BETS, WALLET_TRANSACTIONS
from wagerlake.sources.warehouse import StoredTable
from wagerlake.streaming import bets, deposits, experiments, feed, players
from wagerlake.streaming.runner import Runner, read_landing


def at(time):
    return datetime.fromisoformat(f"2024-01-01 {time}")


@pytest.fixture
def stream(spark, settings, warehouse, tmp_path, monkeypatch):
    """Return a function that runs a job once per batch, given one list of rows per job input.

    On the second batch, the job is first crashed right after a write, before Spark commits the
    batch, and then restarted. The failing write may be one that the job performs at startup.
    """
    settings({"spark.sql.shuffle.partitions": "2"})
    original_write = StoredTable._write

    def write_and_crash(*args):
        original_write(*args)
        raise SystemError("killed")

    def run_batches(job, specs, *batches):
        def run_once():
            inputs = (
                read_landing(spark, str(tmp_path / spec.name), spec) for spec in specs
            )
            handle = job(Runner(warehouse), *inputs)
            handle.query.awaitTermination()
            return handle

        for index, batch in enumerate(batches):
            for spec, rows in zip(specs, batch, strict=True):
                (tmp_path / spec.name).mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(spec, rows),
                    tmp_path / spec.name / f"{index}.parquet",
                )
            if index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(StoredTable, "_write", write_and_crash)
                    with pytest.raises(
                        (StreamingQueryException, SystemError), match="killed"
                    ):
                        run_once()
            handle = run_once()
        return handle.read()

    return run_batches


@pytest.fixture
def stream_bets(stream):
    return lambda job, *batches: stream(job, [BETS], *([rows] for rows in batches))


def test_daily_ggr_ignores_redelivered_rows(spark, stream_bets):
    lost = {"bet_id": 1, "status": "lost", "settled_ts": "2024-03-01"}
    corrected = lost | {"status": "won", "actual_payout": 15}
    very_late = lost | {"bet_id": 2, "settled_ts": "2020-01-01"}
    job = partial(bets.track_daily_ggr, book=make_sportsbook(spark, users=[{}]))
    assert_rows_equal(
        stream_bets(
            job,
            [lost, lost],
            [lost, corrected, lost | {"user_id": 9}],
            [very_late, lost],
        ),
        [
            (date(2020, 1, 1), "EUR", 1, 10, 10, 100.0),
            (date(2024, 3, 1), "EUR", 2, 20, 5, 25.0),
        ],
    )


def test_bets_with_late_arriving_users_are_counted_once(
    spark, without_broadcasts, stream_bets
):
    """The job starts four times; the second run is the simulated crash."""
    books = (
        make_sportsbook(spark, users=[{}] * num_users) for num_users in (1, 2, 3, 4)
    )

    def make_lost_bets(*user_ids):
        settled = {"status": "lost", "settled_ts": "2024-03-01"}
        return [
            settled | {"bet_id": next(bet_ids), "user_id": user_id}
            for user_id in user_ids
        ]

    def job(runner, bet_stream):
        return bets.track_daily_ggr(runner, bet_stream, next(books))

    bet_ids = count(1)
    assert_rows_equal(
        stream_bets(
            job,
            make_lost_bets(1, 2, 2, 3, 4, 9),
            make_lost_bets(2, 3, 4, None),
            make_lost_bets(4, 9),
        ),
        [(date(2024, 3, 1), "EUR", 9, 90, 90, 100.0)],
    )


def test_bets_with_late_arriving_legs_are_counted(
    spark, without_broadcasts, stream_bets
):
    dimensions = dict.fromkeys(
        ["sports", "competitions", "sport_events", "markets", "selections"], [{}]
    )
    legs = table("bet_id", (1,), (2,))
    books = (
        make_sportsbook(spark, **dimensions, bet_selections=legs[:num_legs])
        for num_legs in (0, 0, 2)
    )
    windows = stream_bets(
        lambda runner, bet_stream: bets.track_sport_volume(
            runner, bet_stream, next(books)
        ),
        [{"bet_id": 1}],
        [{"bet_id": 2, "stake": 30}, {"bet_id": 9}],
    )
    starts = ("11:15", "11:30", "11:45", "12:00")
    assert_rows_equal(
        windows.drop("sport"), [(at(start), 2, 40, 30) for start in starts]
    )


def test_stale_row_does_not_overwrite_settlement(stream_bets):
    pending = {"bet_id": 1}
    lost = pending | {"status": "lost", "settled_ts": at("13:00")}
    assert_rows_equal(
        stream_bets(bets.track_bet_state, [pending, {"bet_id": 2}], [lost], [pending]),
        [(1, at("13:00"), "lost", None, 10, 3), (2, None, "pending", None, 10, 1)],
    )


def test_late_row_backdates_first_active_day(stream_bets):
    def make_activity(user_id, day):
        return {"user_id": user_id, "placed_ts": f"2024-01-0{day}"}

    batches = (
        [make_activity(1, 2), make_activity(2, 2), make_activity(None, 5)],
        [make_activity(1, 1), make_activity(1, 2)],
        [make_activity(1, 3)],
    )
    assert_rows_equal(
        stream_bets(players.track_active_players, *batches),
        [
            (date(2024, 1, 1), 1, 1, 0),
            (date(2024, 1, 2), 2, 1, 1),
            (date(2024, 1, 3), 1, 0, 1),
        ],
    )


def test_late_row_merges_two_sessions(stream_bets):
    def make_bets_at(*times, user_id=1):
        return [{"user_id": user_id, "placed_ts": at(time)} for time in times]

    assert_rows_equal(
        stream_bets(
            players.track_sessions,
            make_bets_at("10:00", "11:00", "11:30:01")
            + make_bets_at("10:30", user_id=2),
            make_bets_at("10:30", "10:00"),
            make_bets_at("09:45") + make_bets_at("10:00", user_id=None),
        ),
        [
            (1, at("09:45"), at("11:00"), 5, 50),
            (1, at("11:30:01"), at("11:30:01"), 1, 10),
            (2, at("10:30"), at("10:30"), 1, 10),
        ],
    )


def test_duplicates_are_detected_across_batches(spark, stream_bets):
    job = partial(
        bets.track_quality, book=make_sportsbook(spark, users=[{}]), as_of=at("23:00")
    )
    invalid = {
        "bet_id": 2,
        "user_id": None,
        "stake": 0,
        "status": "won",
        "settled_ts": at("23:01"),
    }
    assert_rows_equal(
        stream_bets(job, [{}], [{}, invalid], [{"placed_ts": "2024-01-02"}]),
        [
            (date(2024, 1, 1), 3, 1, 1, 1, 1, 1, 1, False),
            (date(2024, 1, 2), 1, *[0] * 6, True),
        ],
    )


def test_bet_is_counted_once_per_sport_in_four_sliding_windows(spark, stream_bets):
    dimensions = dict.fromkeys(
        ["sports", "competitions", "sport_events", "markets"], [{}]
    )
    legs = table("selection_id", (1,), (2,))
    book = make_sportsbook(
        spark, **dimensions, selections=[{}, {}], bet_selections=legs
    )
    windows = stream_bets(
        partial(bets.track_sport_volume, book=book),
        [{"placed_ts": at("12:00")}, {"bet_id": 9}],
        [{"placed_ts": at("11:59:59"), "stake": 30}],
    )
    assert_rows_equal(
        windows.drop("sport"),
        [
            (at("11:00"), 1, 30, 30),
            *((at(start), 2, 40, 30) for start in ("11:15", "11:30", "11:45")),
            (at("12:00"), 1, 10, 10),
        ],
    )


def test_sport_volume_handles_nulls_and_duplicate_ids(
    spark, without_broadcasts, stream_bets
):
    book = make_sportsbook(
        spark,
        sports=table("name", ("Bandy",), (None,)),
        competitions=table("sport_id", (1,), (2,)),
        sport_events=table("competition_id", (1,), (2,)),
        markets=table("event_id", (1,), (2,)),
        selections=table("selection_id market_id", (1, 1), (1, 1), (2, 2)),
        bet_selections=table(
            "bet_id selection_id", (1, 1), (1, 1), (2, 2), (3, None), (None, 1)
        ),
    )
    excluded = [
        make_bet(None, "12:00"),
        make_bet(3, "12:00"),
        make_bet(1, "12:00", placed_ts=None),
    ]
    windows = stream_bets(
        partial(bets.track_sport_volume, book=book),
        [
            make_bet(1, "12:00"),
            make_bet(1, "12:14", stake=None),
            make_bet(2, "12:00", stake=None),
            *excluded,
        ]
        * 2,
    )
    starts = ("11:15", "11:30", "11:45", "12:00")
    totals = [("Bandy", 4, 20, 10), (None, 2, 0, None)]
    assert_rows_equal(
        windows, [(at(start), *total) for start in starts for total in totals]
    )


def test_sport_volume_batch_does_not_shuffle_by_bet_and_sport(
    spark, without_broadcasts, stream_bets, monkeypatch
):
    plans = []

    def capture_plan_and_upsert(stored_table, df, tag, upsert=StoredTable.upsert):
        plans.append(physical_plan(df))
        upsert(stored_table, df, tag)

    monkeypatch.setattr(StoredTable, "upsert", capture_plan_and_upsert)
    dimensions = dict.fromkeys(
        ["sports", "competitions", "sport_events", "markets", "selections"], [{}]
    )
    book = make_sportsbook(spark, **dimensions, bet_selections=[{}])
    assert stream_bets(partial(bets.track_sport_volume, book=book), [{}]).count() == 4
    (plan,) = plans
    assert not re.search(r"hashpartitioning\(bet_id#\w+, sport#", plan)


def test_variant_metrics_include_inactive_users_and_exclude_pre_assignment_bets(
    spark, stream_bets
):
    book = make_sportsbook(
        spark,
        experiments=table("status", ("running",), ("paused",)),
        experiment_assignments=table(
            "experiment_id user_id variant",
            (1, 1, "control"),
            (1, 2, "control"),
            (1, 3, "treatment"),
            (2, 1, "control"),
        ),
    )
    lost = {"status": "lost"}
    assert_rows_equal(
        stream_bets(
            partial(experiments.track_experiment_metrics, book=book),
            [lost, lost | {"placed_ts": at("11:59")}],
            [lost | {"bet_type": "accumulator"}],
        ),
        [(1, "control", 2, 2, 1, 10.0, 200.0), (1, "treatment", 1, 0, 0, 0.0, None)],
    )


def make_deposit(transaction_id, time, **overrides):
    return {
        "transaction_id": transaction_id,
        "status": "completed",
        "created_ts": at(time),
        **overrides,
    }


def make_bet(bet_id, time, **overrides):
    return {"bet_id": bet_id, "placed_ts": at(time), **overrides}


def test_deposits_join_to_bets_regardless_of_arrival_order(stream):
    actual = stream(
        deposits.track_deposit_play,
        [WALLET_TRANSACTIONS, BETS],
        (
            [make_deposit(1, "10:20"), make_deposit(2, "10:20", user_id=2)],
            [make_bet(1, "10:19:59")],
        ),
        (
            [make_deposit(1, "10:20")],
            [make_bet(2, "10:50"), make_bet(2, "10:40"), make_bet(3, "10:50:01")],
        ),
        ([make_deposit(4, "10:00", status="failed")], []),
        ([make_deposit(3, "10:50")], [make_bet(4, "10:20")]),
    )
    assert_rows_equal(
        actual,
        [(1, 1, 10, 2, at("10:20")), (2, 2, 10, 0, None), (3, 1, 10, 2, at("10:50"))],
    )


def test_deposit_play_handles_nulls_and_duplicate_ids(without_broadcasts, stream):
    initial_deposits = [
        make_deposit(1, "10:20"),
        make_deposit(2, "10:20", amount=None),
        make_deposit(5, "15:00"),
    ]
    invalid_deposits = [
        make_deposit(None, "10:20"),
        make_deposit(3, "10:20", user_id=None),
        make_deposit(4, "10:20", created_ts=None),
    ]
    invalid_bets = [
        make_bet(None, "10:21"),
        make_bet(7, "10:21", user_id=None),
        make_bet(8, "10:21", placed_ts=None),
    ]
    redelivered = [
        make_deposit(1, "10:20"),
        make_deposit(1, "10:22"),
        make_deposit(1, "10:20", amount=7),
    ]
    actual = stream(
        deposits.track_deposit_play,
        [WALLET_TRANSACTIONS, BETS],
        (
            initial_deposits * 2 + invalid_deposits,
            [make_bet(1, "10:25"), *invalid_bets],
        ),
        (
            [*redelivered, make_deposit(5, "18:00", amount=3)],
            [make_bet(1, "10:25"), make_bet(2, "10:25")] * 2,
        ),
        ([], []),
    )
    matched = [(1, 10), (1, 10), (1, 7), (2, None)]
    assert_rows_equal(
        actual,
        [
            (5, 1, 3, 0, None),
            *(
                (transaction_id, 1, amount, 2, at("10:25"))
                for transaction_id, amount in matched
            ),
        ],
    )


def test_deposit_play_reads_each_input_row_once(spark, warehouse, tmp_path):
    def make_input_stream(spec, rows):
        make_dataframe(spark, spec, rows).write.parquet(str(tmp_path / spec.name))
        return read_landing(spark, str(tmp_path / spec.name), spec)

    deposit_stream = make_input_stream(WALLET_TRANSACTIONS, [make_deposit(1, "10:20")])
    bet_stream = make_input_stream(BETS, [make_bet(1, "10:25"), make_bet(2, "10:35")])
    handle = deposits.track_deposit_play(Runner(warehouse), deposit_stream, bet_stream)
    handle.query.awaitTermination()
    assert sum(progress.numInputRows for progress in handle.query.recentProgress) == 3
    assert_rows_equal(handle.read(), [(1, 1, 10, 2, at("10:25"))])


def test_feed_lines_are_ingested_exactly_once(stream, warehouse):
    valid = {
        "file_name": "a",
        "line": "7,1,single,5,9,,pending,2024-07-03 10:00:00,,EUR",
    }
    malformed = {"file_name": "a", "line": "7,1"}
    totals = stream(feed.ingest_feed, [BET_FEED], ([valid],), ([valid, malformed],))
    assert_rows_equal(totals, [("a", 2, 1, 0, 10)])
    assert warehouse.table("feed_bets").read().count() == 2
    assert warehouse.table("feed_quarantine").read().count() == 1


def test_job_with_trigger_interval_keeps_running(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    runner = Runner(warehouse, interval="100 milliseconds")
    handle = bets.track_bet_state(runner, read_landing(spark, str(landing_dir), BETS))
    try:
        for bet_id in (1, 2):
            make_dataframe(spark, BETS, [{"bet_id": bet_id}]).write.parquet(
                str(landing_dir), mode="append"
            )
            handle.query.processAllAvailable()
            assert handle.read().count() == bet_id
    finally:
        handle.query.stop()
