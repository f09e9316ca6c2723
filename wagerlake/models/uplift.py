"""Uplift models that estimate per-player treatment effects for completed experiments.

For each experiment, one ridge regression per arm predicts the primary metric from a player's
covariates at assignment time. The difference between the two predictions is the player's uplift
(the T-learner of Künzel et al., 2019). Each regression needs only a Gram matrix (sums of
products), so all experiments are fitted from a single aggregation.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension, union_all
from wagerlake.core.scratch import materialise
from wagerlake.experiments.effects import is_in_pre_period
from wagerlake.experiments.metrics import ARMS, arm_exposures, primary_observations
from wagerlake.experiments.parametric import welch_test
from wagerlake.functions.betting import is_accumulator, is_completed_deposit
from wagerlake.functions.money import to_cents
from wagerlake.functions.periods import timestamp_literal
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse

# SQL expression for each covariate, based on account data and the four weeks before assignment.
COVARIATES = {
    "was_active": "sign(bets)",
    "log_bets": "log1p(bets)",
    "log_stakes": "log1p(greatest(stake_cents, 0) / 100)",
    "accumulator_share": "accumulators / bets",
    "had_deposited": "int(deposited_ts < assigned_ts)",
    "log_account_age": "log1p(greatest(datediff(assigned_ts, registration_ts), 0))",
}

FOLDS = 5

# Ridge penalty strength, equivalent to adding this many users on whom a covariate has no effect.
PRIOR_USERS = 100

_ALL_FOLDS = -1


@dataclass(frozen=True)
class Uplift:
    """Predicted uplift per account, with cross-validation results on held-out assignees."""

    rollout: DataFrame
    validation: DataFrame


def _with_covariates(book: Sportsbook, subjects: DataFrame) -> DataFrame:
    """Add the ``COVARIATES`` columns, computed as of each subject's ``assigned_ts``."""
    join_keys = ["user_id", "assigned_ts"]
    bets = book.bets.select(
        "user_id",
        "placed_ts",
        to_cents("stake").alias("stake_cents"),
        is_accumulator().alias("multi"),
    )
    pre_period_stats = (
        join_dimension(bets, subjects.select(*join_keys).distinct(), "user_id")
        .where(is_in_pre_period("placed_ts"))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("bets"),
            F.sum("stake_cents").alias("stake_cents"),
            F.count_if("multi").alias("accumulators"),
        )
    )
    first_deposits = (
        book.wallet_transactions.where(is_completed_deposit())
        .groupBy("user_id")
        .agg(F.min("created_ts").alias("deposited_ts"))
    )
    return (
        subjects.join(pre_period_stats, join_keys, "left")
        .join(first_deposits, "user_id", "left")
        .join(book.users.select("user_id", "registration_ts"), "user_id", "left")
        .selectExpr(
            *subjects.columns,
            *(
                f"double(zeroifnull({expr})) AS {name}"
                for name, expr in COVARIATES.items()
            ),
        )
    )


def _fit(examples: DataFrame) -> DataFrame:
    """Fit uplift ``weights`` per experiment, on all examples and with each ``fold`` held out.

    The first weight is the intercept. A model is skipped if either arm has no training data.
    """
    terms = ["1D", *COVARIATES, "metric_value"]

    def fit_ridge(gram: np.ndarray) -> np.ndarray:
        n_users = gram[0, 0]
        means = gram[0, 1:] / gram[0, 0]
        scatter = gram[1:, 1:] - n_users * np.outer(means, means)
        penalty = PRIOR_USERS * np.maximum(np.diag(scatter)[:-1] / n_users, 1e-6)
        slopes = np.linalg.solve(scatter[:-1, :-1] + np.diag(penalty), scatter[:-1, -1])
        return np.r_[means[-1] - slopes @ means[:-1], slopes]

    def fit_experiment(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        models = []
        for fold in [_ALL_FOLDS, *range(FOLDS)]:
            train_pdf = pdf[pdf["fold"] != fold]
            arms = [
                train_pdf.loc[train_pdf["variant"] == arm, "products"] for arm in ARMS
            ]
            if all(len(arm) for arm in arms):
                control, treatment = (
                    fit_ridge(sum(arm).reshape(len(terms), -1)) for arm in arms
                )
                models.append((*key, fold, (treatment - control).round(8)))
        return pd.DataFrame(
            models, columns=["experiment_id", "metric", "fold", "weights"]
        )

    gram_sql = ", ".join(f"sum({left} * {right})" for left in terms for right in terms)
    return (
        examples.groupBy("experiment_id", "metric", "variant", "fold")
        .agg(F.expr(f"array({gram_sql})").alias("products"))
        .groupBy("experiment_id", "metric")
        .applyInPandas(
            fit_experiment,
            "experiment_id bigint, metric string, fold int, weights array<double>",
        )
    )


def _predicted_uplift() -> Column:
    weights = F.col("weights")
    return sum(
        (weights[i] * F.col(name) for i, name in enumerate(COVARIATES, start=1)),
        weights[0],
    )


def _cross_validate(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compare arms with Welch's t-test, split by whether out-of-fold uplift is positive."""
    fold_models = models.selectExpr("experiment_id", "fold AS left_out", "weights")
    held_out = (
        join_dimension(examples, fold_models, "experiment_id")
        .where("fold = left_out")
        .withColumn("target", _predicted_uplift() > 0)
    )
    return welch_test(held_out, by=["experiment_id", "metric", "target"])


def model_uplift(book: Sportsbook, warehouse: Warehouse, as_of: datetime) -> Uplift:
    """Fit and store a model for every completed experiment, and score all accounts at ``as_of``.

    ``predicted_uplift`` is in the unit of the experiment's metric, and ``target`` flags the
    accounts for which the treatment is expected to increase that metric.
    """
    completed = book.experiments.where("status = 'completed'")
    assignees = arm_exposures(book).where("experiment_status = 'completed'")
    accounts = book.users.select(
        "user_id", timestamp_literal(as_of).alias("assigned_ts")
    )
    subjects = union_all(
        [assignees.select("user_id", "assigned_ts", "experiment_id"), accounts]
    )
    features = materialise(_with_covariates(book, subjects))

    outcomes = primary_observations(book, completed, exposed_only=True).dropna(
        subset="metric_value"
    )
    examples = materialise(
        features.join(outcomes, ["experiment_id", "user_id"])
        .withColumn("metric_value", F.col("metric_value").cast("double"))
        .withColumn("fold", F.pmod(F.xxhash64("user_id"), F.lit(FOLDS)).cast("int"))
    )
    models = warehouse.store("uplift_model", _fit(examples))
    validation = warehouse.store("uplift_validation", _cross_validate(examples, models))

    # With one short weight array per experiment, the models are small enough to send to every task.
    final_models = models.where(F.col("fold") == _ALL_FOLDS).agg(
        F.collect_list(F.struct("experiment_id", "metric", "weights"))
    )
    rollout = (
        features.where("experiment_id IS NULL")
        .withColumn("models", final_models.scalar())
        .select("user_id", *COVARIATES, F.inline("models"))
        .select(
            "experiment_id",
            "metric",
            "user_id",
            _predicted_uplift().alias("predicted_uplift"),
        )
        .withColumn("target", F.col("predicted_uplift") > 0)
    )
    return Uplift(rollout, validation)
