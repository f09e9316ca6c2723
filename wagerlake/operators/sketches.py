"""Approximate aggregations using mergeable sketches, for when exact results are too expensive.

Distinct players are counted with theta sketches. A sketch trimmed to its nominal size retains
the smallest hashes of a set, so estimates are unaffected by duplicates, row order or
partitioning. Sets smaller than the nominal size are counted exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.scratch import materialise
from wagerlake.functions.money import cents_to_decimal, to_cents
from wagerlake.functions.periods import ALL_TIME, Period, day_of, month_label, month_of
from wagerlake.operators.legs import bets_with_competitions
from wagerlake.operators.segments import QUINTILES, rfm_measures, rfm_values
from wagerlake.sources.schema import MONEY
from wagerlake.sources.sportsbook import Sportsbook

# 2^13 hashes take 64 kB and give a standard error of 1.1%.
SKETCH_SIZE_LOG2 = 13

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

STAKE_PERCENTILES = (25, 50, 75, 90, 99)


def _player_sketch() -> Column:
    sketch = F.theta_sketch_agg("user_id", SKETCH_SIZE_LOG2)
    # A sketch can grow to twice its nominal size during aggregation; a self-union trims it.
    return F.theta_union(sketch, sketch, SKETCH_SIZE_LOG2)


def daily_player_sketches(book: Sportsbook, period: Period = ALL_TIME) -> DataFrame:
    """Return one row per day with a ``bet_rows`` count and a ``players`` sketch for storage."""
    return (
        book.placed_in(period)
        .where("user_id IS NOT NULL")
        .groupBy(day_of("placed_ts").alias("activity_date"))
        .agg(F.count("*").alias("bet_rows"), _player_sketch().alias("players"))
    )


def active_players_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active players per day, week and month without rescanning the bets."""
    return (
        daily_sketches.withColumns(
            {
                "day": F.col("activity_date"),
                "week": F.trunc("activity_date", "week"),
                "month": F.trunc("activity_date", "month"),
            }
        )
        .unpivot(
            ["bet_rows", "players"], ["day", "week", "month"], "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("bet_rows").alias("bet_rows"),
            F.theta_union_agg("players", SKETCH_SIZE_LOG2).alias("players"),
        )
        .withColumn("players", F.theta_sketch_estimate("players"))
    )


def audience_overlap(book: Sportsbook) -> DataFrame:
    """For each pair of competitions, estimate how many players bet on either and on both.

    To avoid a player-level self-join, each audience is aggregated into one sketch and only
    competition IDs are paired, with one pair per output row.
    """
    audiences = materialise(
        bets_with_competitions(book)
        .groupBy("competition_id")
        .agg(_player_sketch().alias("players"))
    )
    following_window = Window.orderBy("competition_id").rowsBetween(
        1, Window.unboundedFollowing
    )
    pairs = audiences.select(
        F.col("competition_id").alias("competition_a"),
        F.collect_list("competition_id").over(following_window).alias("partners"),
    ).select("competition_a", F.explode("partners").alias("competition_b"))
    union_size = F.theta_sketch_estimate(
        F.theta_union("players_a", "players_b", SKETCH_SIZE_LOG2)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("players_a", "players_b")
    )
    return (
        pairs.repartition(book.spark.sparkContext.defaultParallelism, "competition_b")
        .join(audiences.toDF("competition_a", "players_a"), "competition_a")
        .join(audiences.toDF("competition_b", "players_b"), "competition_b")
        .withColumn("either_players", union_size)
        .withColumn("shared_players", F.least(intersection_size, "either_players"))
        .select("competition_a", "competition_b", "either_players", "shared_players")
    )


def stake_quantiles(
    book: Sportsbook, percentiles: Sequence[int] = STAKE_PERCENTILES
) -> DataFrame:
    """Return approximate stake percentiles per placement month, currency and bet type."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        book.bets.groupBy(month_of("placed_ts").alias("month"), "currency", "bet_type")
        .agg(
            F.count("*").alias("bets"),
            F.percentile_approx(to_cents("stake"), fractions, RANK_ACCURACY).alias(
                "stakes"
            ),
        )
        .select("*", F.posexplode("stakes").alias("index", "stake_cents"))
        .select(
            month_label("month").alias("yr_month"),
            "currency",
            "bet_type",
            F.lit(list(percentiles))[F.col("index")].alias("pct"),
            "bets",
            cents_to_decimal("stake_cents", MONEY).alias("stake_at_pct"),
        )
    )


def approximate_rfm_scores(book: Sportsbook) -> DataFrame:
    """Compute RFM scores from approximate quintile bounds, with 1 for the highest values.

    This avoids a sort and, unlike exact quintiles, always gives tied players the same score.
    """
    players = materialise(rfm_values(book.bets.where("user_id IS NOT NULL")))
    measures = rfm_measures()
    fractions = [quintile / QUINTILES for quintile in range(1, QUINTILES)]
    bounds = F.struct(
        *(
            F.percentile_approx(measure, fractions, RANK_ACCURACY).alias(name)
            for name, measure in measures.items()
        )
    )

    def compute_score(name: str) -> Column:
        cutoffs = F.col("bounds")[name]
        return 1 + sum(
            (measures[name] < cutoffs[i]).cast("int") for i in range(len(fractions))
        )

    return (
        players.withColumn("bounds", players.agg(bounds).scalar())
        .withColumns({name: compute_score(name) for name in measures})
        .drop("bounds")
    )
