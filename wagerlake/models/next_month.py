"""Next-month churn and stakes predictions for the players active in a given month.

Both jobs train on earlier months whose labels were known by month end, store the model, score
with the stored copy, and store evaluation metrics, which are valid once the next month is complete.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.ranking import with_weight_below
from wagerlake.core.scratch import materialise
from wagerlake.functions.periods import month_start
from wagerlake.models import linear
from wagerlake.models.features import FEATURES, build_monthly_features
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import StoredTable, Warehouse


@dataclass(frozen=True)
class Predictions:
    """Per-player predictions, and per-predictor metrics comparing the model with baselines."""

    players: DataFrame
    quality: DataFrame


def _split_history_and_current(
    book: Sportsbook, month: date
) -> tuple[DataFrame, DataFrame]:
    month = month_start(month)
    examples = materialise(build_monthly_features(book).where(F.col("month") <= month))
    return examples.where(F.col("month") < month), examples.where(
        F.col("month") == month
    )


def _stack_predictions(
    players: DataFrame, actual: Column, **predictors: Column
) -> DataFrame:
    """Unpivot each predictor and a constant mean baseline into a ``predicted`` column."""
    predictors["best_constant"] = players.agg(F.avg(actual)).scalar()
    columns = (
        prediction.cast("double").alias(name) for name, prediction in predictors.items()
    )
    return players.select(actual.alias("actual"), *columns).unpivot(
        "actual", list(predictors), "predictor", "predicted"
    )


def _evaluate_churn(players: DataFrame) -> DataFrame:
    """Compute ROC AUC (ties count as half) and mean squared error for each predictor."""
    predictions = _stack_predictions(
        players,
        F.col("churned").cast("double"),
        model=F.col("churn_probability"),
        idle_share_of_month=F.expr("idle_days / day(last_day(month))"),
    )
    histogram = predictions.groupBy("predictor", "predicted").agg(
        F.count_if(F.col("actual") == 1).alias("churned"),
        F.count_if(F.col("actual") == 0).alias("stayed"),
        F.sum(F.expr("pow(predicted - actual, 2)")).alias("error"),
    )
    concordant_pairs = F.expr("sum(churned * (weight_below + stayed / 2))")
    total_pairs = F.expr("double(sum(churned)) * sum(stayed)")
    return (
        with_weight_below(histogram, ["predictor"], "predicted", "stayed")
        .groupBy("predictor")
        .agg(
            F.try_divide(concordant_pairs, total_pairs).alias("auc"),
            F.expr("sum(error) / sum(churned + stayed)").alias("mean_squared_error"),
        )
    )


def _evaluate_stakes(players: DataFrame) -> DataFrame:
    predictions = _stack_predictions(
        players,
        F.log1p("next_stakes"),
        model=F.log1p("predicted_stakes"),
        same_again=F.log1p("stakes"),
    )
    msle = F.avg(F.expr("pow(predicted - actual, 2)"))
    return predictions.groupBy("predictor").agg(msle.alias("mean_squared_log_error"))


def train_churn(history: DataFrame, model_table: StoredTable) -> None:
    """Fit and store a logistic regression on ``build_monthly_features`` rows with known labels."""
    linear.save_models(
        model_table, {"churn": linear.fit_logistic(history, FEATURES, F.col("churned"))}
    )


def score_churn(players: DataFrame, model_table: StoredTable) -> DataFrame:
    """Add the stored model's ``churn_probability`` to ``build_monthly_features`` output."""
    weights = linear.load_models(model_table)["churn"]
    return players.withColumn("churn_probability", linear.probability(weights))


def train_stakes(history: DataFrame, model_table: StoredTable) -> None:
    """Fit and store a two-part model: retention probability and log stakes of retained players."""
    is_retained = ~F.col("churned")
    retention_weights = linear.fit_logistic(history, FEATURES, is_retained)
    stakes_weights = linear.fit_least_squares(
        history.where(is_retained), FEATURES, F.log1p("next_stakes")
    )
    linear.save_models(
        model_table, {"stays": retention_weights, "amount": stakes_weights}
    )


def score_stakes(players: DataFrame, model_table: StoredTable) -> DataFrame:
    """Add the stored model's ``predicted_stakes`` to ``build_monthly_features`` output.

    The product of the two regressions is the expected log stakes. The back-transformed prediction
    is a typical amount, suitable for ranking players, but its sum underestimates the expected total.
    """
    weights = linear.load_models(model_table)
    log_stakes_if_retained = F.greatest(
        linear.linear_score(weights["amount"]), F.lit(0.0)
    )
    expected_log_stakes = linear.probability(weights["stays"]) * log_stakes_if_retained
    return players.withColumn("predicted_stakes", F.expm1(expected_log_stakes))


def predict_churn(book: Sportsbook, warehouse: Warehouse, month: date) -> Predictions:
    """Predict each player's probability of placing no bets next month."""
    history, current = _split_history_and_current(book, month)
    model_table = warehouse.table("churn_model")
    train_churn(history, model_table)
    players = score_churn(current, model_table)
    return Predictions(
        players.select("user_id", "churned", "churn_probability"),
        warehouse.store("churn_model_quality", _evaluate_churn(players)),
    )


def predict_stakes(book: Sportsbook, warehouse: Warehouse, month: date) -> Predictions:
    """Predict each player's stakes for next month."""
    history, current = _split_history_and_current(book, month)
    model_table = warehouse.table("stakes_model")
    train_stakes(history, model_table)
    players = score_stakes(current, model_table)
    return Predictions(
        players.select("user_id", "stakes", "next_stakes", "predicted_stakes"),
        warehouse.store("stakes_model_quality", _evaluate_stakes(players)),
    )
