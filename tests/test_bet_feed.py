"""Tests for bet feed parsing, loading and merging on synthetic lines, many deliberately malformed."""

from datetime import datetime
from decimal import Decimal

from tests.builders import make_dataframe, table
from tests.support import assert_rows_equal
from wagerlake.plans import feed
from wagerlake.sources.bet_feed import parse_feed
from wagerlake.sources.schema import BET_FEED, BETS


def line(**overrides):
    defaults = (
        "7",
        "1",
        "single",
        "5.00",
        "9.5",
        "",
        "pending",
        "2024-07-03 10:00:00",
        "",
        "EUR",
    )
    return ",".join(
        (dict(zip(BETS.columns, defaults, strict=True)) | overrides).values()
    )


def test_invalid_lines_report_a_rejection_reason(spark):
    expected_reasons = {
        "": None,
        "bet_id,anything": None,
        line(user_id="", stake="-5"): None,
        line(status='"two\nlines"'): None,
        line(bet_id=""): "missing bet_id",
        line(status='""'): "missing status",
        line(bet_id="1" * 19): "malformed bet_id",
        line(user_id="-1"): "malformed user_id",
        line(stake=" 5"): "malformed stake",
        line(stake="5."): "malformed stake",
        line(stake="1.005"): "malformed stake",
        line(stake='"5\n"'): "malformed stake",
        line(actual_payout="1" * 11): "malformed actual_payout",
        line(placed_ts="2023-02-29 10:00:00"): "malformed placed_ts",
        line(placed_ts="2024-07-03 23:59:60"): "malformed placed_ts",
        line(settled_ts="2024-07-03T10:00:00"): "malformed settled_ts",
        line(currency="EUR,"): "11 fields instead of 10",
        line(status='"open'): "broken quoting",
        line(status='"a"b'): "broken quoting",
        line(status='a"b'): "broken quoting",
        '"' + 'x""' * 100_000: "broken quoting",
        '"",' * 100_000: "100001 fields instead of 10",
    }
    parsed = parse_feed(
        make_dataframe(spark, BET_FEED, [{"line": text} for text in expected_reasons])
    ).collect()
    assert {row.line: row.reason for row in parsed} == expected_reasons
    assert [row.outcome for row in parsed[:5]] == ["skipped"] * 2 + ["accepted"] * 2 + [
        "rejected"
    ]
    assert all(row.currency is None for row in parsed if row.outcome != "accepted")


def test_accepted_values_are_cast_but_not_normalised(spark):
    text = line(bet_id='"007"', bet_type=" Single ", status='"held, ""manual"""')
    parsed = parse_feed(make_dataframe(spark, BET_FEED, [{"line": text}])).first()
    assert (parsed.bet_id, parsed.bet_type, parsed.status) == (
        7,
        " Single ",
        'held, "manual"',
    )
    assert (parsed.potential_payout, parsed.actual_payout) == (Decimal("9.50"), None)
    assert parsed.placed_ts == datetime(2024, 7, 3, 10)


def test_batch_load_is_idempotent(spark, warehouse):
    lines = table(
        "file_name line", ("a", line()), ("a", line()), ("a", "oops"), ("b", "")
    )
    for _ in range(2):
        feed.load_feed(warehouse, make_dataframe(spark, BET_FEED, lines), "monday")
    assert_rows_equal(
        feed.file_totals(warehouse), [("a", 2, 1, 0, 10), ("b", 0, 0, 1, 0)]
    )
    assert warehouse.table(feed.FEED_BETS).read().count() == 2
    quarantine_df = (
        warehouse.table(feed.FEED_QUARANTINE)
        .read()
        .select("file_name", "line", "reason")
    )
    assert_rows_equal(quarantine_df, [("a", "oops", "1 fields instead of 10")])


def test_merge_is_idempotent_and_handles_out_of_order_batches(spark, warehouse):
    earlier_batch = table(
        "line_id landed_ts line",
        (8, "2024-07-03", line(bet_id="2", status="won")),
        (9, "2024-07-03", line(bet_id="3", status="pending")),
    )
    later_batch = table(
        "line_id landed_ts line",
        (1, "2024-07-04", line(bet_id="2", status="lost")),
        (2, "2024-07-04", line(bet_id="2", status="void")),
        (3, "2024-07-04", line(bet_id="3", status="lost")),
        (4, "2024-07-04", line(bet_id="1", stake="lots")),
    )
    exported_bets = table(
        "bet_id status settled_ts", (1, "lost", "2024-01-02"), (1, "pending", None)
    )
    feed.seed_current_bets(
        warehouse, make_dataframe(spark, BETS, [*exported_bets, {"bet_id": 2}])
    )
    for batch in (earlier_batch, later_batch, earlier_batch, later_batch):
        feed.merge_feed(warehouse, make_dataframe(spark, BET_FEED, batch))
    assert_rows_equal(
        feed.current_bets_table(warehouse).read().select("bet_id", "status", "origin"),
        [(1, "lost", "kept"), (2, "void", "updated"), (3, "lost", "inserted")],
    )
    quarantine_df = feed.merge_quarantine_table(warehouse).read()
    assert_rows_equal(
        quarantine_df.select("line_id", "reason"), [(4, "malformed stake")]
    )
