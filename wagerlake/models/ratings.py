"""Bradley-Terry team strength ratings, used to sanity-check odds.

A team of strength s is expected to take s / (s + t) of the points against one of strength t. Each
team is regularised with one pseudo-draw against strength 1, which keeps unbeaten teams' ratings
finite and fixes the scale. Competitions are independent and are fitted in parallel by Newton's
method. Input is pre-aggregated to one row per team and opponent, regardless of match count.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.models.newton import MatrixVectorProduct, minimise
from wagerlake.sources.sportsbook import Sportsbook

_SCORE_PATTERN = r"\A([0-9]{1,3})-([0-9]{1,3})\z"
_RATING_SCHEMA = (
    "competition_id bigint, team string, played bigint, points double, strength double"
)


def _head_to_head_totals(book: Sportsbook) -> DataFrame:
    """Aggregate matches ``played`` and ``points`` won per competition, team and opponent."""
    home, away = (
        F.regexp_extract("result", _SCORE_PATTERN, group).cast("int")
        for group in (1, 2)
    )
    return (
        book.sport_events.where("status = 'settled' AND home_team != away_team")
        .where(F.col("result").rlike(_SCORE_PATTERN))
        .withColumn("home_points", (1 + F.signum(home - away)) / 2)
        .selectExpr(
            "competition_id",
            """stack(2, home_team, away_team, home_points,
                        away_team, home_team, 1 - home_points) AS (team, opponent, points)""",
        )
        .groupBy("competition_id", "team", "opponent")
        .agg(F.count("*").alias("played"), F.sum("points").alias("points"))
    )


def team_strength_ratings(book: Sportsbook) -> DataFrame:
    """Return match count, points and strength per team, using settled matches with valid scores."""

    def fit_competition(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["team", "opponent"])
        teams = pdf.groupby(["competition_id", "team"], as_index=False).sum(
            numeric_only=True
        )
        team_idx, opp_idx = (
            pd.Index(teams["team"]).get_indexer(pdf[c]) for c in ("team", "opponent")
        )
        games = pdf["played"].to_numpy()
        points = teams["points"].to_numpy() + 0.5

        def objective(
            rating: np.ndarray,
        ) -> tuple[float, np.ndarray, MatrixVectorProduct]:
            pair_lse = np.logaddexp(rating[team_idx], rating[opp_idx])
            prior_lse = np.logaddexp(rating, 0)
            prob = np.exp(rating[team_idx] - pair_lse)
            prior_prob = np.exp(rating - prior_lse)
            pair_var = games * prob * (1 - prob)
            prior_var = prior_prob * np.exp(-prior_lse)
            return (
                games @ pair_lse / 2 + prior_lse.sum() - points @ rating,
                np.bincount(team_idx, games * prob) + prior_prob - points,
                lambda v: np.bincount(team_idx, pair_var * (v[team_idx] - v[opp_idx]))
                + prior_var * v,
            )

        return teams.assign(strength=np.exp(minimise(objective, np.zeros(len(teams)))))

    return (
        _head_to_head_totals(book)
        .groupBy("competition_id")
        .applyInPandas(fit_competition, _RATING_SCHEMA)
    )
