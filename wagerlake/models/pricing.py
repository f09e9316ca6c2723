"""Odds calibration: a selection's true win probability as a function of its odds."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension
from wagerlake.functions.betting import MAX_ODDS, MIN_ODDS
from wagerlake.models.newton import MatrixVectorProduct, minimise
from wagerlake.sources.sportsbook import Sportsbook

_FIT_SCHEMA = (
    "market_type string, selections bigint, wins bigint, intercept double, slope double"
)


def odds_win_model(book: Sportsbook) -> DataFrame:
    """Fit a logistic regression of wins on the implied log-odds for each market type.

    Fair odds have intercept 0 and ``slope`` 1, and a unit ridge penalty shrinks the fit towards
    those values. A slope above 1 means that long shots win less often than their odds imply.

    Selections are pre-aggregated by odds. Odds have three decimal places, so the task that fits a
    market type receives fewer than a million rows regardless of the number of selections.
    """

    def fit_market_type(prices: pd.DataFrame) -> pd.DataFrame:
        prices = prices.sort_values("odds")
        trials = prices["selections"].to_numpy(float)
        wins = prices["wins"].to_numpy(float)
        design = np.column_stack([np.ones(len(prices)), -np.log(prices["odds"] - 1)])
        fair_weights = np.array([0.0, 1.0])

        def objective(
            weights: np.ndarray,
        ) -> tuple[float, np.ndarray, MatrixVectorProduct]:
            logits = design @ weights
            deviation = weights - fair_weights
            win_prob = np.exp(-np.logaddexp(0, -logits))
            return (
                trials @ np.logaddexp(0, logits)
                - wins @ logits
                + deviation @ deviation / 2,
                design.T @ (trials * win_prob - wins) + deviation,
                (
                    (design.T * trials * win_prob * (1 - win_prob)) @ design + np.eye(2)
                ).dot,
            )

        intercept, slope = minimise(objective, fair_weights)
        totals = prices.groupby("market_type", as_index=False)[
            ["selections", "wins"]
        ].sum()
        return totals.assign(intercept=intercept, slope=slope)

    def predict_win_prob(odds: int) -> Column:
        return F.expr(
            f"1 / (1 + exp(slope * ln({odds} - 1) - intercept)) AS chance_at_{odds}"
        )

    settled = (
        book.selections.where(F.col("result").isin("win", "lose"))
        .where((F.col("odds") > MIN_ODDS) & (F.col("odds") <= MAX_ODDS))
        .select("market_id", "odds", "result")
    )
    return (
        join_dimension(
            settled, book.markets.select("market_id", "market_type"), "market_id"
        )
        .groupBy("market_type", F.col("odds").cast("double").alias("odds"))
        .agg(
            F.count("*").alias("selections"),
            F.count_if(F.col("result") == "win").alias("wins"),
        )
        .groupBy("market_type")
        .applyInPandas(fit_market_type, _FIT_SCHEMA)
        .select(
            "market_type",
            "selections",
            "wins",
            "slope",
            predict_win_prob(2),
            predict_win_prob(10),
        )
    )
