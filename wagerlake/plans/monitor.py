"""Experiment monitoring job: test every running experiment and raise alerts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wagerlake.experiments.analysis import analyse_experiments, format_summary_table
from wagerlake.experiments.parametric import ALPHA
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonitorResult:
    """The ``ab_results``, ``ab_alerts`` and ``ab_summary`` tables written by a monitor run."""

    results: DataFrame
    alerts: DataFrame
    summary: DataFrame


def run_monitor(
    book: Sportsbook, warehouse: Warehouse, alpha: float = ALPHA
) -> MonitorResult:
    """Test all running experiments in one pass over the fact tables.

    Each significant result triggers an alert. An experiment that cannot be tested is recorded with
    its ``error`` and excluded from the summary.
    """
    results = warehouse.store("ab_results", analyse_experiments(book, "running", alpha))
    significant_results = results.where("is_significant").select(
        "experiment_id", "experiment_name", "metric", "relative_lift", "p_value"
    )
    for row in results.where("is_significant OR failed").toLocalIterator():
        if row.failed:
            log.error("Cannot test %s: %s", row.experiment_name, row.error)
        else:
            message = "%s moved %s by %+.2f%% (p = %.4f)"
            log.warning(
                message, row.experiment_name, row.metric, row.relative_lift, row.p_value
            )
    return MonitorResult(
        results,
        warehouse.store("ab_alerts", significant_results),
        warehouse.store("ab_summary", format_summary_table(results, alpha)),
    )
