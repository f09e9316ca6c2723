"""The eight data quality checks run on every load, and flagging of invalid bets for quarantine."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.id_sets import count_excess_rows
from wagerlake.core.joins import join_dimension, union_all
from wagerlake.core.scratch import materialise
from wagerlake.functions.betting import MAX_ODDS, MIN_ODDS
from wagerlake.functions.periods import timestamp_literal
from wagerlake.sources.sportsbook import Sportsbook

log = logging.getLogger(__name__)

# The checks in reporting order, and what each one counts.
CHECKS = {
    "no_null_user_ids": "bets without a user",
    "no_orphan_bets": "bets whose user has no account",
    "no_negative_stakes": "bets with a stake of zero or less",
    "no_future_settled_dates": "bets settled in the future",
    "stake_vs_payout_consistency": "bets whose payout contradicts their status",
    "no_duplicate_bets": "surplus rows of repeated bet ids",
    "selection_odds_range": f"selections priced below {MIN_ODDS} or above {MAX_ODDS}",
    "experiment_variant_balance": "experiments with unbalanced arms",
}

# Allowed range for the percentage of an experiment's users in its control arm.
MIN_CONTROL_PCT = 40
MAX_CONTROL_PCT = 60


class QualityGateError(RuntimeError):
    """Raised when a load fails at least one quality check."""

    def __init__(self, failed_checks: Sequence[str]):
        super().__init__(f"Failed quality checks: {', '.join(failed_checks)}")
        self.failed_checks = tuple(failed_checks)


def accounts(book: Sportsbook) -> DataFrame:
    """Return every known ``user_id`` with ``has_account`` set to true."""
    return book.users.select("user_id", F.lit(True).alias("has_account"))


def with_account_flag(book: Sportsbook, bets: DataFrame) -> DataFrame:
    """Add ``has_account``, which is null for bets with no matching user."""
    return join_dimension(bets, accounts(book), "user_id", "left", skew_of=book.bets)


def user_violation_conditions() -> dict[str, Column]:
    """Map each user check to its failure condition on the output of ``with_account_flag``."""
    return {
        "no_null_user_ids": F.isnull("user_id"),
        "no_orphan_bets": F.isnull("has_account"),
    }


def value_violation_conditions(now: Column) -> dict[str, Column]:
    """Map each bet value check to its failure condition. A null result counts as a pass."""
    has_payout = F.zeroifnull("actual_payout") > 0
    status = F.col("status")
    return {
        "no_negative_stakes": F.col("stake") <= 0,
        "no_future_settled_dates": F.col("settled_ts") > now,
        "stake_vs_payout_consistency": status
        == F.when(has_payout, "lost").otherwise("won"),
    }


def _count_violations(df: DataFrame, count_exprs: Mapping[str, Column]) -> DataFrame:
    totals = df.agg(
        *(F.zeroifnull(expr).alias(name) for name, expr in count_exprs.items())
    )
    return totals.unpivot([], list(count_exprs), "check_name", "violations")


def _bet_violations(book: Sportsbook, as_of: datetime) -> DataFrame:
    """Run five checks in one pass, pre-aggregating bets by user so the join is one-to-one."""
    value_conditions = value_violation_conditions(timestamp_literal(as_of))
    counts_by_user = book.bets.groupBy("user_id").agg(
        F.count("*").alias("bets"),
        *(F.count_if(cond).alias(name) for name, cond in value_conditions.items()),
    )
    return _count_violations(
        counts_by_user.join(accounts(book), "user_id", "left"),
        {
            name: F.sum(F.when(cond, F.col("bets")))
            for name, cond in user_violation_conditions().items()
        }
        | {name: F.sum(name) for name in value_conditions},
    )


def _duplicate_bets(book: Sportsbook) -> DataFrame:
    excess_count = count_excess_rows(book.bets, "bet_id")
    return excess_count.selectExpr(
        "'no_duplicate_bets' AS check_name", "surplus AS violations"
    )


def _mispriced_selections(book: Sportsbook) -> DataFrame:
    out_of_range_count = F.count_if(~F.col("odds").between(MIN_ODDS, MAX_ODDS))
    return _count_violations(
        book.selections, {"selection_odds_range": out_of_range_count}
    )


def unbalanced_experiments(book: Sportsbook) -> DataFrame:
    """Return the ids of experiments whose share of control users is outside the allowed range."""
    n_control = F.count_if(F.col("variant") == "control")
    n_users = F.count("*")
    is_balanced = (100 * n_control).between(
        MIN_CONTROL_PCT * n_users, MAX_CONTROL_PCT * n_users
    )
    return (
        book.experiment_assignments.groupBy("experiment_id")
        .agg(is_balanced.alias("is_balanced"))
        .where("NOT is_balanced")
        .select("experiment_id")
    )


def _unbalanced_arms(book: Sportsbook) -> DataFrame:
    return unbalanced_experiments(book).agg(
        F.lit("experiment_variant_balance").alias("check_name"),
        F.count("*").alias("violations"),
        F.sort_array(F.collect_list("experiment_id"))
        .cast("array<string>")
        .alias("culprits"),
    )


def quality_report(
    book: Sportsbook, as_of: datetime, checks: Sequence[str] = tuple(CHECKS)
) -> DataFrame:
    """Return one row per check with ``passed``, ``violations`` and human-readable ``details``.

    Settlements after ``as_of`` count as future-dated. Only the scans needed for the requested
    ``checks`` are run.
    """
    if unknown := [name for name in checks if name not in CHECKS]:
        raise ValueError(
            f"Unknown check {unknown[0]!r}; choose from {', '.join(CHECKS)}"
        )
    standalone_checks = {
        "no_duplicate_bets": _duplicate_bets,
        "selection_odds_range": _mispriced_selections,
        "experiment_variant_balance": _unbalanced_arms,
    }
    results = [
        run_check(book)
        for name, run_check in standalone_checks.items()
        if name in checks
    ]
    if set(checks) - standalone_checks.keys():
        results.insert(
            0, _bet_violations(book, as_of).where(F.col("check_name").isin(*checks))
        )
    report = union_all(results)

    descriptions = F.map_from_arrays(F.lit(list(CHECKS)), F.lit(list(CHECKS.values())))
    details = F.format_string("%d %s", "violations", descriptions[F.col("check_name")])
    if "culprits" in report.columns:
        details = F.concat_ws(
            ": ", details, F.nullif(F.array_join("culprits", ", "), F.lit(""))
        )
    return report.select(
        "check_name",
        F.expr("violations = 0 AS passed"),
        "violations",
        details.alias("details"),
    )


def review_quality_report(report: DataFrame, enforce: bool = True) -> list[str]:
    """Log every result of a ``quality_report`` and return the names of the failed checks.

    With ``enforce``, any failure raises ``QualityGateError`` after all results are logged.
    """
    results = sorted(
        report.collect(), key=lambda row: list(CHECKS).index(row.check_name)
    )
    for row in results:
        level = logging.INFO if row.passed else logging.WARNING
        log.log(level, "%s: %s", row.check_name, row.details)
    failed_checks = [row.check_name for row in results if not row.passed]
    if failed_checks and enforce:
        raise QualityGateError(failed_checks)
    return failed_checks


def with_failed_checks(book: Sportsbook, as_of: datetime) -> DataFrame:
    """Return all bets with a comma-separated ``failed_checks`` column, empty for valid rows.

    All rows with a duplicated bet id fail, since there is no way to tell which is correct.
    """
    duplicates = (
        book.bets.groupBy("bet_id")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    conditions = user_violation_conditions() | value_violation_conditions(
        timestamp_literal(as_of)
    )
    conditions["no_duplicate_bets"] = F.isnotnull("copies")
    failed_checks = F.concat_ws(
        ",", *(F.when(cond, name) for name, cond in conditions.items())
    )
    flagged_bets = join_dimension(
        with_account_flag(book, book.bets),
        materialise(duplicates),
        "bet_id",
        "left",
        book.bets,
    )
    return flagged_bets.select(*book.bets.columns, failed_checks.alias("failed_checks"))
