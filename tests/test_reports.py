"""Tests that every built-in report matches its SQL definition."""

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, database, sample_dir
from wagerlake.experiments.metrics import METRICS
from wagerlake.queries import reports, sql_definitions

REPORTS = reports()
SQL = sql_definitions()

# For reports that return rows on empty input, the predicate each of those rows must satisfy.
EMPTY_INPUT_PREDICATES = {
    "domain_audit": "null_rows = 0",
    "player_state_projection": "expected_players = 0",
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql_on_sample_data(spark, name):
    assert_matches_sql(REPORTS[name](spark, sample_dir()), SQL[name], sample_dir())


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql_on_edge_cases_with_non_default_config(
    spark, settings, odd_dir, name
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_matches_sql(REPORTS[name](spark, odd_dir), SQL[name], odd_dir)


def test_every_experiment_and_metric_has_a_result_or_an_error(spark):
    def run_report(name):
        rows = REPORTS[name](spark, sample_dir()).collect()
        return {(row.experiment_id, row.metric): row for row in rows}

    results = run_report("ab_analyse")
    stat_tests = run_report("ab_proportion_test") | run_report("ab_welch_test")
    registry = database(sample_dir()).sql(
        "SELECT experiment_id, metric, name FROM experiments"
    )
    experiments = registry.fetchall()
    assert {key: row.experiment_name for key, row in results.items()} == {
        (exp_id, metric): name for exp_id, _, name in experiments for metric in METRICS
    }
    for key, row in results.items():
        assert (row.error is None) != (row.p_value is None)
        if row.error is None and min(row.control_n, row.treatment_n) > 20:
            assert row.p_value == stat_tests[key].p_value

    primary_results = [
        results[exp_id, metric]
        for exp_id, metric, _ in experiments
        if metric in METRICS
    ]
    assert_rows_equal(
        REPORTS["ab_summary_table"](spark, sample_dir()).select(
            "Experiment", "Metric", "p-value"
        ),
        [
            (row.experiment_name, row.metric, row.p_value)
            for row in primary_results
            if row.error is None
        ],
    )


def test_each_check_report_matches_its_quality_gate_row(spark):
    gate_rows = REPORTS["quality_gate"](spark, sample_dir()).collect()
    assert len(gate_rows) == 8
    for row in gate_rows:
        assert_rows_equal(
            REPORTS[row.check_name](spark, sample_dir()).select(*row.asDict()), [row]
        )
