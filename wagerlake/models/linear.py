"""Linear models that are fitted by MLlib, stored as a table of weights and scored in SQL."""

import math
from collections.abc import Collection, Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.literals import create_small_dataframe
from wagerlake.sources.warehouse import StoredTable

INTERCEPT = "intercept"

Weights = Mapping[str, float]

_WEIGHTS_SCHEMA = "model string, feature string, weight double"

# A small ridge penalty ensures a unique solution with constant or collinear features.
_PENALTY = 1e-3

# Round weights to remove floating-point noise caused by nondeterministic task completion order.
_WEIGHT_PLACES = 6


def _fit(
    examples: DataFrame, feature_cols: Collection[str], label: Column, family: str
) -> Weights:
    labelled = examples.select(*feature_cols, label.cast("double").alias("label"))
    count, min_label, max_label = labelled.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        intercept = min_label or 0.0
        if family == "binomial":
            intercept = math.log(
                (count * intercept + 1) / (count * (1 - intercept) + 1)
            )
        return {INTERCEPT: intercept}
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(labelled)
    model = GeneralizedLinearRegression(family=family, regParam=_PENALTY).fit(vectors)
    weights = {
        INTERCEPT: model.intercept,
        **dict(zip(feature_cols, model.coefficients, strict=True)),
    }
    return {
        name: round(float(weight), _WEIGHT_PLACES) for name, weight in weights.items()
    }


def fit_least_squares(
    examples: DataFrame, feature_cols: Collection[str], label: Column
) -> Weights:
    """Fit least-squares weights for ``linear_score``. A constant label yields that constant."""
    return _fit(examples, feature_cols, label, "gaussian")


def fit_logistic(
    examples: DataFrame, feature_cols: Collection[str], label: Column
) -> Weights:
    """Fit logistic weights for ``probability``. Single-class data yields a smoothed base rate."""
    return _fit(examples, feature_cols, label, "binomial")


def linear_score(weights: Weights) -> Column:
    """Return the intercept plus the weighted sum of a row's features."""
    terms = (
        F.col(name) * weights[name] for name in sorted(weights) if name != INTERCEPT
    )
    return sum(terms, F.lit(weights[INTERCEPT]))


def probability(weights: Weights) -> Column:
    """Apply the logistic function to ``linear_score``."""
    return 1 / (1 + F.exp(-linear_score(weights)))


def save_models(table: StoredTable, models: Mapping[str, Weights]) -> None:
    """Overwrite the table with one weight row per model and feature."""
    rows = [
        (name, *item) for name, weights in models.items() for item in weights.items()
    ]
    table.replace(create_small_dataframe(table.spark, rows, _WEIGHTS_SCHEMA))


def load_models(table: StoredTable) -> dict[str, Weights]:
    """Load the weights written by ``save_models``, keyed by model name."""
    models = {}
    for name, feature, weight in table.read(_WEIGHTS_SCHEMA).collect():
        models.setdefault(name, {})[feature] = weight
    return models
