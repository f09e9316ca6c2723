"""Validate significance tests against textbook values and brute-force implementations."""

import itertools
import math
import statistics
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_sportsbook, table
from tests.support import assert_rows_equal, database, sample_dir
from wagerlake.experiments import analysis, metrics, nonparametric, parametric, planning
from wagerlake.plans.monitor import run_monitor
from wagerlake.queries import experiments as reports
from wagerlake.queries import sql_definitions


def make_observations(spark, *experiments):
    """Build an observations DataFrame from one (control, treatment) sample pair per experiment."""
    rows = [
        {
            "experiment_id": experiment_id,
            "metric": "m",
            "variant": arm,
            "metric_value": float(value),
        }
        for experiment_id, arms in enumerate(experiments)
        for arm, values in zip(metrics.ARMS, arms, strict=True)
        for value in values
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def make_conversions(n_converted, n_users):
    return [1] * n_converted + [0] * (n_users - n_converted)


def arms_by_experiment(data_dir, metric):
    """Query DuckDB for the control and treatment values of each experiment that has both arms."""
    values = defaultdict(lambda: defaultdict(list))
    rows = database(data_dir).sql(sql_definitions()[f"metric_{metric}"]).fetchall()
    for experiment_id, _, variant, _, value in rows:
        values[experiment_id][variant].append(float(value))
    pairs = {
        exp_id: (arms["control"], arms["treatment"]) for exp_id, arms in values.items()
    }
    return {exp_id: arms for exp_id, arms in pairs.items() if all(arms)}


def reference_student_p_value(t, dof):
    x = np.linspace(0, abs(t), 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * scale * np.trapezoid((1 + x**2 / dof) ** (-(dof + 1) / 2), x)


def u_statistic(control, treatment):
    return (np.sign(np.subtract.outer(treatment, control)) + 1).sum() / 2


def test_proportion_test_matches_textbook_values(spark):
    results = analysis.analyse(
        make_observations(
            spark,
            (make_conversions(100, 200), make_conversions(120, 200)),
            (make_conversions(191, 500), make_conversions(223, 500)),
            ([0] * 5, [0] * 5),
        )
    )
    assert_rows_equal(
        results.select("statistic", "p_value", "ci_lower", "ci_upper", "relative_lift"),
        [
            (2.0101, 0.0444, 0.0030, 0.1970, 20.0),
            (2.0545, 0.0399, 0.0031, 0.1249, 16.75),
            (0.0, 1.0, 0.0, 0.0, 0.0),
        ],
    )


@pytest.mark.parametrize(
    "test_type, label, statistic, p_value",
    [
        ("auto", "Welch's t-test", 1.8974, 0.1075),
        ("continuous", "Welch's t-test", 1.8974, 0.1075),
        ("nonparametric", "Mann-Whitney U", 20.0, 0.1412),
    ],
)
def test_continuous_metric_analysis_matches_textbook_values(
    spark, test_type, label, statistic, p_value
):
    df = make_observations(spark, ([1, 2, 3, 4, 5], [2, 4, 6, 8, 10]))
    result = analysis.analyse(df, test_type=test_type).first()
    assert (result.test_type, result.statistic, result.p_value) == (
        label,
        statistic,
        p_value,
    )
    assert (result.relative_lift, result.confidence_level) == (100, 95)
    assert result.ci_lower < 0 < result.ci_upper and not result.is_significant


def test_untestable_experiments_report_errors_without_affecting_others(spark):
    df = make_observations(
        spark, ([1, 2], []), ([3], [4, 5]), ([0.1] * 7, [0.3] * 7), ([1, 2], [5, 5])
    )
    assert_rows_equal(
        analysis.analyse(df.repartition(5)).select(
            "experiment_id", "error", "statistic"
        ),
        [
            (0, analysis.EMPTY_ARM_REASON, None),
            (1, analysis.NO_VARIANCE_REASON, None),
            (2, analysis.NO_VARIANCE_REASON, None),
            (3, None, 7.0),
        ],
    )


def test_invalid_arguments_raise_value_error(spark):
    df = make_observations(spark, ([1], [2]))
    with pytest.raises(ValueError, match="Unknown test type"):
        analysis.analyse(df, test_type="bayesian")
    with pytest.raises(ValueError, match="alpha"):
        parametric.welch_test(df, alpha=5)
    with pytest.raises(ValueError, match="Unknown metric 'minutes_watched'"):
        metrics.user_metrics(make_sportsbook(spark), ["ggr", "minutes_watched"])


def test_welch_test_matches_brute_force(spark, data_dir):
    results = {row[:2]: row for row in reports.ab_welch_test(spark, data_dir).collect()}
    for metric in metrics.AMOUNT_METRICS:
        for experiment_id, arms in arms_by_experiment(data_dir, metric).items():
            row = results.pop((experiment_id, metric))
            assert row[2:6] == pytest.approx(
                [*map(len, arms), *map(statistics.fmean, arms)]
            )
            if min(map(len, arms)) == 1 or all(len(set(arm)) == 1 for arm in arms):
                assert row[6:] == (None,) * 6
                continue
            variances_of_mean = [statistics.variance(arm) / len(arm) for arm in arms]
            std_error = math.sqrt(sum(variances_of_mean))
            dof = std_error**4 / sum(
                v**2 / (len(arm) - 1) for v, arm in zip(variances_of_mean, arms)
            )
            t = (row.treatment_mean - row.control_mean) / std_error
            assert (row.statistic, row.df) == pytest.approx((t, dof))
            assert row.p_value == round(reference_student_p_value(t, dof), 4)
            assert (row.ci_lower + row.ci_upper) / 2 == pytest.approx(t * std_error)
            assert reference_student_p_value(
                row.ci_upper / std_error - t, dof
            ) == pytest.approx(0.05)
    assert not results


def test_mann_whitney_matches_brute_force(spark, data_dir):
    results = {
        row[:2]: row for row in reports.ab_mann_whitney(spark, data_dir).collect()
    }
    for metric in metrics.AMOUNT_METRICS:
        for experiment_id, (control, treatment) in arms_by_experiment(
            data_dir, metric
        ).items():
            row = results.pop((experiment_id, metric))
            assert row.statistic == u_statistic(control, treatment)
            n_pairs = len(control) * len(treatment)
            n = len(control + treatment)
            tie_counts = np.unique(control + treatment, return_counts=True)[1]
            if tie_counts.max() > 1:
                variance = (
                    n_pairs
                    / 12
                    * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
                )
                deviation = abs(row.statistic - n_pairs / 2) - 0.5
                p_value = (
                    math.erfc(deviation / math.sqrt(2 * variance))
                    if deviation > 0
                    else 1
                )
                assert row.p_value == round(p_value, 4)
    assert not results


def test_mann_whitney_p_value_is_exact_for_small_arms_without_ties(spark):
    rng = np.random.default_rng(1)
    sizes = [(1, 1), (1, 6), (2, 2), (3, 4), (5, 3), (8, 8), (9, 7), (2, 120)]
    experiments = [np.split(rng.permutation(c + t), [c]) for c, t in sizes]
    results = nonparametric.mann_whitney(
        make_observations(spark, *experiments)
    ).orderBy("experiment_id")
    for row, (control_n, treatment_n) in zip(results.collect(), sizes, strict=True):
        min_n = min(control_n, treatment_n)
        rank_sets = itertools.combinations(range(control_n + treatment_n), min_n)
        u_values = np.array([sum(ranks) - math.comb(min_n, 2) for ranks in rank_sets])
        tail_prob = min(
            (u_values <= row.statistic).mean(), (u_values >= row.statistic).mean()
        )
        assert row.p_value == pytest.approx(min(1, 2 * tail_prob))


def bootstrap_median_differences(control, treatment, replicates):
    rng = np.random.default_rng(2)
    control_medians, treatment_medians = (
        np.median(rng.choice(arm, (replicates, len(arm))), axis=1)
        for arm in (control, treatment)
    )
    return treatment_medians - control_medians


@pytest.mark.parametrize("alpha", [0.05, 0.6])
def test_bootstrap_distribution_matches_full_resampling(spark, alpha):
    rng = np.random.default_rng(3)
    sizes = [(1, 2), (4, 6), (9, 10), (40, 41)]
    experiments = [
        [rng.lognormal(size=size) for size in arm_sizes] for arm_sizes in sizes
    ]
    df = make_observations(spark, *experiments)
    results = nonparametric.bootstrap_median_ci(df, alpha, replicates=20_000)
    for row, arms in zip(
        results.orderBy("experiment_id").collect(), experiments, strict=True
    ):
        assert (row.control_median, row.treatment_median) == pytest.approx(
            [*map(np.median, arms)]
        )
        reference_diffs = bootstrap_median_differences(*arms, 100_000)
        for bound, level in [(row.ci_lower, alpha / 2), (row.ci_upper, 1 - alpha / 2)]:
            low, high = np.quantile(reference_diffs, [level - 0.012, level + 0.012])
            assert low - 1e-9 <= bound <= high + 1e-9


def test_bootstrap_on_sample_data_approximates_reference_and_is_deterministic(
    spark, settings
):
    results = reports.ab_bootstrap_median_ci(spark, sample_dir()).collect()
    experiments = arms_by_experiment(sample_dir(), "ggr")
    assert {row.experiment_id for row in results} == experiments.keys()
    for row in results:
        reference_diffs = bootstrap_median_differences(
            *experiments[row.experiment_id], 10_000
        )
        limits = np.percentile(reference_diffs, [0.5, 6, 94, 99.5]) + [
            -0.01,
            0.01,
            -0.01,
            0.01,
        ]
        assert (
            limits[0] <= row.ci_lower <= limits[1]
            and limits[2] <= row.ci_upper <= limits[3]
        )
    settings(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert_rows_equal(reports.ab_bootstrap_median_ci(spark, sample_dir()), results)


def test_monitor_uses_the_appropriate_test_for_each_metric(spark, data_dir):
    running_experiments = database(data_dir).sql(
        "SELECT experiment_id, metric FROM experiments WHERE status = 'running'"
    )
    welch_results = {
        row[:2]: row for row in reports.ab_welch_test(spark, data_dir).collect()
    }
    results = {
        row.experiment_id: row for row in reports.ab_monitor(spark, data_dir).collect()
    }
    for experiment_id, metric in running_experiments.fetchall():
        row, expected = results.pop(experiment_id), None
        experiment_arms = (
            arms_by_experiment(data_dir, metric) if metric in metrics.METRICS else {}
        )
        if arms := experiment_arms.get(experiment_id):
            expected = welch_results.get((experiment_id, metric))
            if {*arms[0], *arms[1]} <= {0, 1}:
                expected = parametric.proportion_test(
                    make_observations(spark, arms)
                ).first()
        assert row.failed == (expected is None or expected.statistic is None)
        for column in ("control_mean", "statistic", "p_value", "ci_lower", "ci_upper"):
            assert row[column] == (
                None if row.failed else pytest.approx(expected[column], abs=5.1e-5)
            )
    assert not results


def test_required_sample_sizes(spark):
    designs_df = spark.createDataFrame(
        [(0.25, 0.1), (0.25, 0.2), (0.25, -0.2), (0.0, 0.1), (5 / 6, 0.2), (0.25, 0.0)],
        "baseline_rate double, min_detectable double",
    )
    sizes = [
        row.required_n
        for row in planning.with_required_sample_size(designs_df).collect()
    ]
    assert sizes[:3] == pytest.approx([4862, 1251, 1094], abs=2)
    assert sizes[3:] == [None] * 3


def test_monitor_alerts_summarises_and_records_failures(spark, warehouse, caplog):
    experiments = table(
        "name metric status",
        ("works", "first_deposit_rate", "running"),
        ("flat", "accumulator_bet_rate", "running"),
        ("unmeasurable", "minutes_watched", "running"),
        ("deserted", "ggr", "running"),
        ("over", "first_deposit_rate", "completed"),
    )
    assignments = [
        {
            "experiment_id": experiment_id,
            "user_id": user_id,
            "variant": metrics.ARMS[user_id // 200],
        }
        for experiment_id in (1, 2, 3, 5)
        for user_id in range(400)
    ]
    deposits = [
        {"user_id": user_id, "status": "completed"} for user_id in range(100, 320)
    ]
    sportsbook = make_sportsbook(
        spark,
        experiments=experiments,
        experiment_assignments=assignments,
        wallet_transactions=deposits,
    )

    run = run_monitor(sportsbook, warehouse)

    assert_rows_equal(
        run.results.select(
            "experiment_name", "control_n", "is_significant", "failed", "error"
        ),
        [
            ("works", 200, True, False, None),
            ("flat", 200, False, False, None),
            ("unmeasurable", 200, None, True, "unknown metric: minutes_watched"),
            ("deserted", 0, None, True, analysis.EMPTY_ARM_REASON),
        ],
    )
    alerts_df = warehouse.table("ab_alerts").read()
    assert_rows_equal(alerts_df, [(1, "works", "first_deposit_rate", 20.0, 0.0444)])
    assert_rows_equal(
        run.summary.select("Experiment", "CI 95%", "Significant"),
        [("works", "[0.003, 0.197]", "YES"), ("flat", "[0.0, 0.0]", "no")],
    )
    assert "Cannot test unmeasurable" in caplog.text and "+20.00%" in caplog.text
