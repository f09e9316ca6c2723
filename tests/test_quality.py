"""Tests that each quality check and audit flags invalid rows and accepts valid ones."""

from datetime import datetime

import pytest

from tests.builders import make_sportsbook, table
from tests.support import assert_rows_equal, database
from wagerlake import Sportsbook
from wagerlake.plans.audit import run_domain_audit
from wagerlake.plans.quarantine import quarantine_bets
from wagerlake.quality import constraints, gate
from wagerlake.sources.schema import TABLES

AS_OF = datetime(2024, 7, 3)


@pytest.fixture(scope="module")
def dirty_book(spark):
    """Build a sportsbook with synthetic violations and their nearest valid boundary values."""
    bets = [
        *table("user_id", (None,), (99,)),
        *table("stake", (0,), (-5,), (0.01,)),
        *table("settled_ts", ("2024-07-03 00:00:01",), ("2024-07-03 00:00:00",)),
        *table("status actual_payout", ("won", None), ("won", 0), ("lost", 10)),
        *table(
            "status actual_payout",
            ("lost", None),
            ("lost", -1),
            ("WON", None),
            ("won", 1),
        ),
        *table("bet_id", (500,), (500,), (500,)),
    ]
    assignments = [
        {
            "experiment_id": experiment,
            "user_id": user,
            "variant": "control" if user < size else "b",
        }
        for experiment, size in {1: 3, 2: 4, 3: 6, 10: 7}.items()
        for user in range(10)
    ]
    selections = table("odds", (0.999,), (1,), (1000,), (1000.001,))
    return make_sportsbook(
        spark,
        bets=bets,
        users=[{}],
        selections=selections,
        experiment_assignments=assignments,
    )


def test_every_check_counts_its_violations(dirty_book):
    report = gate.quality_report(dirty_book, AS_OF).collect()
    assert [row.check_name for row in report] == list(gate.CHECKS)
    assert [row.violations for row in report] == [1, 2, 2, 1, 3, 2, 2, 2]
    assert report[-1].details == "2 experiments with unbalanced arms: 1, 10"


@pytest.mark.parametrize("check", gate.CHECKS)
def test_each_check_runs_individually(dirty_book, check):
    report = gate.quality_report(dirty_book, AS_OF, [check])
    assert_rows_equal(report.select("check_name", "passed"), [(check, False)])


def test_gate_lists_all_failures_and_raises_only_when_enforced(spark, dirty_book):
    report = gate.quality_report(dirty_book, AS_OF)
    assert gate.review_quality_report(report, enforce=False) == list(gate.CHECKS)
    with pytest.raises(gate.QualityGateError, match=", ".join(gate.CHECKS)):
        gate.review_quality_report(report)
    assert (
        gate.review_quality_report(
            gate.quality_report(make_sportsbook(spark, bets=[{}], users=[{}]), AS_OF)
        )
        == []
    )


def test_quarantine_preserves_all_rows_and_leaves_only_valid_bets(
    dirty_book, warehouse
):
    valid_df, quarantined_df = quarantine_bets(dirty_book, warehouse, AS_OF)
    assert_rows_equal(
        valid_df.union(quarantined_df.drop("failed_checks")), dirty_book.bets.collect()
    )
    report = gate.quality_report(dirty_book.replacing(bets=valid_df), AS_OF)
    assert gate.review_quality_report(report, enforce=False) == list(gate.CHECKS)[-2:]


def test_key_audit_matches_per_key_sql_queries(spark, data_dir):
    def query_count(sql):
        return database(data_dir).sql(sql).fetchall()[0][0]

    expected = []
    for name, spec in TABLES.items():
        keys = [
            ("primary", spec.primary_key),
            *(("unique", ",".join(key)) for key in spec.unique),
        ]
        for kind, key in keys:
            duplicates = query_count(
                f"SELECT count(*) - count(DISTINCT ({key})) FROM {name}"
            )
            expected.append((name, kind, key, duplicates, duplicates == 0))
        for key, parent in spec.references.items():
            orphans = query_count(
                f"SELECT count({key}) FROM {name} ANTI JOIN {parent} USING ({key})"
            )
            expected.append((name, "foreign", key, orphans, orphans == 0))
    assert len(expected) == 28
    assert_rows_equal(
        constraints.key_audit(Sportsbook.from_parquet(spark, data_dir)), expected
    )


def test_domain_audit_matches_per_column_counts(spark, data_dir):
    expected = []
    for name, spec in TABLES.items():
        relation = database(data_dir).table(name)
        for column in relation.columns:
            values = [value for (value,) in relation.select(column).fetchall()]
            allowed = spec.allowed.get(column)
            invalid_count = allowed and sum(
                value not in (None, *allowed) for value in values
            )
            expected.append((name, column, values.count(None), invalid_count))
    audit = constraints.domain_audit(Sportsbook.from_parquet(spark, data_dir))
    assert_rows_equal(audit.drop("required", "missing_required"), expected)


def test_only_nulls_in_required_columns_are_flagged(dirty_book, warehouse, caplog):
    flagged = run_domain_audit(dirty_book, warehouse).where("missing_required")
    assert_rows_equal(
        flagged.select("table_name", "column_name"), [("bets", "user_id")]
    )
    assert "bets.user_id is required" in caplog.text


def test_constraint_audit_reports_every_constraint_type(dirty_book):
    failures = constraints.constraint_audit(dirty_book).where(
        "table_name = 'bets' AND NOT passed"
    )
    assert_rows_equal(
        failures.select("kind", "column_names", "violations"),
        [
            ("primary", "bet_id", 2),
            ("foreign", "user_id", 1),
            ("not_null", "user_id", 1),
            ("enum", "status", 1),
        ],
    )
