"""Player segmentation using k-means on recency, frequency and monetary (RFM) features."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.literals import create_small_dataframe
from wagerlake.core.scratch import materialise
from wagerlake.operators.segments import rfm_values
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import StoredTable, Warehouse

NUM_CLUSTERS = 7

# Feature expressions, before standardisation to zero mean and unit variance.
_FEATURE_EXPRS = (
    "double(recency_days)",
    "log1p(frequency)",
    "log1p(greatest(monetary, 0))",
)

_MODEL_SCHEMA = (
    "means array<double>, scales array<double>, centres array<array<double>>"
)

# Seeded k-means initialisation depends on partitioning, so partition by player count rather than
# Spark cluster size. Stored values are rounded to remove floating-point noise from summation order.
_MIN_PARTITIONS = 8
_PLAYERS_PER_PARTITION = 1_000_000
_DECIMAL_PLACES = 6

# The fit converges once no centre moves more than this many standard deviations.
_TOLERANCE = 0.02
_MAX_ITERATIONS = 100


def build_rfm_features(book: Sportsbook, as_of: date) -> DataFrame:
    """Compute each player's ``recency_days``, ``frequency`` and ``monetary`` over all history."""
    return rfm_values(book.bets.where("user_id IS NOT NULL")).select(
        "user_id",
        F.datediff(F.lit(as_of), "last_bet_date").alias("recency_days"),
        "frequency",
        "monetary",
    )


def _scale_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.expr(expr) - m) * s
        for expr, m, s in zip(_FEATURE_EXPRS, means, scales, strict=True)
    ]


def fit_clusters(
    players: DataFrame, model_table: StoredTable, num_clusters: int = NUM_CLUSTERS
) -> None:
    """Fit k-means on ``build_rfm_features`` output and store the scaling parameters and centres.

    Up to ``num_clusters`` centres are stored, with the most recently active cluster first.
    """
    player_count, means, stddevs = players.selectExpr(
        "count(*)",
        f"array({', '.join(f'zeroifnull(avg({expr}))' for expr in _FEATURE_EXPRS)})",
        f"array({', '.join(f'zeroifnull(stddev_pop({expr}))' for expr in _FEATURE_EXPRS)})",
    ).first()
    means = [round(mean, _DECIMAL_PLACES) for mean in means]
    scales = [
        1 / rounded if (rounded := round(stddev, _DECIMAL_PLACES)) else 0.0
        for stddev in stddevs
    ]

    centres = [[0.0] * len(_FEATURE_EXPRS)]
    if any(scales):
        num_partitions = max(
            _MIN_PARTITIONS, math.ceil(player_count / _PLAYERS_PER_PARTITION)
        )
        vectors = (
            players.repartition(num_partitions, "user_id")
            .sortWithinPartitions("user_id")
            .select(
                array_to_vector(F.array(*_scale_features(means, scales))).alias(
                    "features"
                )
            )
        )
        model = KMeans(
            k=num_clusters, seed=0, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
        ).fit(vectors)
        centres = sorted(
            centre.round(_DECIMAL_PLACES).tolist() for centre in model.clusterCenters()
        )
    model_table.replace(
        create_small_dataframe(
            model_table.spark, [(means, scales, centres)], _MODEL_SCHEMA
        )
    )


def assign_clusters(players: DataFrame, model_table: StoredTable) -> DataFrame:
    """Add the ``cluster_id`` of the nearest stored centre to ``build_rfm_features`` output."""
    means, scales, centres = model_table.read(_MODEL_SCHEMA).first()
    features = _scale_features(means, scales)
    distances = [
        F.struct(
            sum((x - c) ** 2 for x, c in zip(features, centre, strict=True)).alias(
                "distance"
            ),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centre in enumerate(centres)
    ]
    return players.withColumn("cluster_id", F.array_min(F.array(*distances))["number"])


def cluster_players(book: Sportsbook, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Fit the clusters, store them as ``player_cluster_model`` and assign every player."""
    players = materialise(build_rfm_features(book, as_of))
    model_table = warehouse.table("player_cluster_model")
    fit_clusters(players, model_table)
    return assign_clusters(players, model_table)
