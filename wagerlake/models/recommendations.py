"""Item-based collaborative filtering to recommend competitions a player has not bet on yet.

Every competition a player has bet on counts as a favourite, with weight 1 / n for the n-th most
played. A candidate's score is the weighted sum of its normalised co-occurrence with each
favourite. Model size and work per player are bounded by the number of competitions.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension
from wagerlake.core.scratch import materialise
from wagerlake.functions.periods import Period
from wagerlake.operators.legs import bets_with_competitions
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse

RECOMMENDATIONS_PER_PLAYER = 3


@dataclass(frozen=True)
class Recommendations:
    """Recommended competitions, with holdout hit rates for the model and a popularity baseline."""

    picks: DataFrame
    hit_rates: DataFrame


def _collect_ranked_competitions(score: Column) -> Column:
    """Collect competition ids by descending score, then ascending id, skipping null scores."""
    sort_key = F.when(
        score.isNotNull(), F.struct((-score).alias("rank"), "competition_id")
    )
    return F.sort_array(F.collect_list(sort_key))["competition_id"]


def _player_preferences(book: Sportsbook, cutoff: date) -> DataFrame:
    """List each player's competitions before the cutoff (``played``) and since (``later``).

    Both arrays are sorted by descending leg count and bounded by the number of competitions.
    """
    is_before_cutoff = Period.before(cutoff).covers("placed_ts")
    return (
        bets_with_competitions(book)
        .groupBy("user_id", "competition_id")
        .agg(
            F.sum(F.when(is_before_cutoff, F.col("legs"))).alias("before"),
            F.sum(F.when(~is_before_cutoff, F.col("legs"))).alias("after"),
        )
        .groupBy("user_id")
        .agg(
            _collect_ranked_competitions(F.col("before")).alias("played"),
            _collect_ranked_competitions(F.col("after")).alias("later"),
        )
        .where("size(played) > 0")
    )


def _rank_competitions(preferences: DataFrame) -> DataFrame:
    """Return a ``ranked`` array of competitions per player, ordered by affinity score."""

    def to_decimal(fraction: Column) -> Column:
        # Decimal sums are order-independent, which keeps tie-breaking deterministic.
        return fraction.cast("decimal(16,15)")

    favourites = preferences.select(
        "*", F.posexplode("played").alias("place", "favourite")
    )
    weight = 1 / (F.col("place") + 1)
    total_weight = F.sum("fans").over(Window.partitionBy("favourite")).cast("double")
    affinity = materialise(
        favourites.withColumn("competition_id", F.explode("played"))
        .where("competition_id != favourite")
        .groupBy("favourite", "competition_id")
        .agg(F.sum(to_decimal(weight)).alias("fans"))
        .select(
            "favourite", "competition_id", (F.col("fans") / total_weight).alias("share")
        )
    )
    return (
        join_dimension(
            favourites.select("user_id", "place", "favourite"), affinity, "favourite"
        )
        .groupBy("user_id", "competition_id")
        .agg(F.sum(to_decimal(weight * F.col("share"))).alias("score"))
        .groupBy("user_id")
        .agg(_collect_ranked_competitions(F.col("score")).alias("ranked"))
    )


def recommend_competitions(
    book: Sportsbook, warehouse: Warehouse, cutoff: date
) -> Recommendations:
    """Recommend up to three new competitions to each player, training on bets before ``cutoff``.

    Only players with such bets are included. Short lists are padded with the most popular
    competitions. Hit rates are evaluated on players who later bet on a new competition.
    """
    preferences = materialise(_player_preferences(book, cutoff))
    by_competition = preferences.select(
        F.explode("played").alias("competition_id")
    ).groupBy("competition_id")
    popular_ids = (
        by_competition.count()
        .agg(_collect_ranked_competitions(F.col("count")))
        .scalar()
    )
    padded_ranking = F.concat(F.coalesce("ranked", "candidates"), "candidates")
    player_recs = materialise(
        preferences.join(_rank_competitions(preferences), "user_id", "left")
        .withColumn("candidates", F.array_except(popular_ids, "played"))
        .select(
            "user_id",
            F.slice(
                F.array_except(padded_ranking, "played"), 1, RECOMMENDATIONS_PER_PLAYER
            ).alias("model"),
            F.slice("candidates", 1, RECOMMENDATIONS_PER_PLAYER).alias("popularity"),
            F.array_intersect("later", "candidates").alias("tried"),
        )
    )
    hit_rates = (
        player_recs.where("size(tried) > 0")
        .unpivot("tried", ["model", "popularity"], "recommender", "picks")
        .groupBy("recommender")
        .agg(
            F.count("*").alias("test_players"),
            F.count_if(F.arrays_overlap("picks", "tried")).alias("hits"),
        )
        .withColumn("hit_rate", F.expr("hits / test_players"))
    )
    picks = player_recs.select("user_id", F.posexplode("model")).selectExpr(
        "user_id", "pos + 1 AS pick_rank", "col AS competition_id"
    )
    return Recommendations(
        picks, warehouse.store("recommendation_hit_rates", hit_rates)
    )
