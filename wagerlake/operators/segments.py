"""Player segmentation by recency, frequency and monetary value of stakes (RFM).

Scores are quintiles across all players. By default the top quintile scores 1, matching the marts
that dashboards read. The segment rules treat high scores as better, so "Champions" are then the
least engaged players. Pass ``best_is_high=True`` for segments that match their labels.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.core.ranking import with_lazy_tiles, with_tiles
from wagerlake.functions.money import MONEY_TOTAL_TYPE, to_cents, money_sum
from wagerlake.functions.periods import Period
from wagerlake.functions.rounding import rounded_percent, rounded_ratio
from wagerlake.sources.sportsbook import Sportsbook

QUINTILES = 5
SEGMENT_WINDOW_DAYS = 90
INACTIVE = "Inactive"


class Segment(NamedTuple):
    label: str
    short_label: str
    rule: str


# Marketing segments in priority order. The first matching rule determines a player's segment.
SEGMENTS = (
    Segment("Champions", "Champions", "r_score + f_score + m_score >= 13"),
    Segment("Loyal Players", "Loyal", "r_score + f_score + m_score >= 10"),
    Segment("Potential Loyalists", "Potential", "r_score >= 4 AND f_score >= 3"),
    Segment("New Players", "New", "r_score >= 4"),
    Segment("At Risk", "At Risk", "r_score <= 2 AND f_score >= 4"),
    Segment("Churned", "Churned", "r_score <= 2 AND f_score <= 2"),
    Segment("Occasional", "Occasional", "true"),
)


def segment_from_scores(short_labels: bool = False) -> Column:
    """Derive the segment label from the ``r_score``, ``f_score`` and ``m_score`` columns."""
    return F.coalesce(
        *(
            F.when(
                F.expr(segment.rule),
                segment.short_label if short_labels else segment.label,
            )
            for segment in SEGMENTS
        )
    )


def rfm_values(bets: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Aggregate last bet date, bet count and stakes per player. Null user ids form one group."""
    return bets.groupBy(*groups, "user_id").agg(
        F.max("placed_ts").cast("date").alias("last_bet_date"),
        F.count("*").alias("frequency"),
        money_sum(to_cents("stake")).alias("monetary"),
    )


def rfm_measures() -> dict[str, Column]:
    """Map each score column to an integer measure from ``rfm_values``, where higher is better."""
    return {
        "r_score": F.unix_date("last_bet_date"),
        "f_score": F.col("frequency"),
        "m_score": (F.col("monetary") * 100).cast("bigint"),
    }


def _compute_rfm_scores(
    bets: DataFrame, best_is_high: bool, groups: Sequence[str] = ()
) -> DataFrame:
    measures = rfm_measures()
    scores = with_tiles(
        rfm_values(bets, groups), measures, QUINTILES, "user_id", groups
    )
    if best_is_high:
        return scores.withColumns(
            {name: QUINTILES + 1 - F.col(name) for name in measures}
        )
    return scores


def rfm_scores(book: Sportsbook, best_is_high: bool = False) -> DataFrame:
    """Compute exact RFM quintiles over all history, breaking ties by ascending user id."""
    return _compute_rfm_scores(book.bets, best_is_high)


def live_rfm_scores(book: Sportsbook) -> DataFrame:
    """Return a lazy version of ``rfm_scores`` for use in a view, recomputed on every read."""
    return with_lazy_tiles(rfm_values(book.bets), rfm_measures(), QUINTILES, "user_id")


def rfm_segments(
    book: Sportsbook, as_of: datetime, best_is_high: bool = False
) -> DataFrame:
    """Score and segment every player who bet in the 90 days up to ``as_of``."""
    recent_bets = book.placed_in(Period.trailing(as_of, SEGMENT_WINDOW_DAYS))
    return _compute_rfm_scores(recent_bets, best_is_high).select(
        "user_id",
        F.datediff(F.lit(as_of.date()), "last_bet_date").alias("recency_days"),
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.expr("r_score + f_score + m_score").alias("rfm_total"),
        segment_from_scores().alias("segment"),
    )


def rfm_segment_summary(
    book: Sportsbook, as_of: datetime, best_is_high: bool = False
) -> DataFrame:
    """Summarise size and activity per 90-day segment. ``pct_revenue`` is its share of stakes."""
    segment_totals = (
        rfm_segments(book, as_of, best_is_high)
        .groupBy("segment")
        .agg(
            F.count("*").alias("player_count"),
            F.sum("recency_days").alias("recency_days"),
            F.sum("frequency").alias("bets"),
            F.sum("monetary").cast(MONEY_TOTAL_TYPE).alias("total_spend"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per segment.
    overall_spend = F.sum("total_spend").over(Window.partitionBy())
    return segment_totals.select(
        "segment",
        "player_count",
        rounded_ratio("recency_days", "player_count", 1).alias("avg_recency_days"),
        rounded_ratio("bets", "player_count", 1).alias("avg_bets"),
        rounded_ratio("total_spend", "player_count", 2).alias("avg_spend"),
        "total_spend",
        rounded_percent("total_spend", overall_spend, 1).alias("pct_revenue"),
    )


def spend_by_segment(scores: DataFrame) -> DataFrame:
    """Aggregate ``rfm_scores`` or its mart to player count and mean stakes per short label."""
    return scores.groupBy(segment_from_scores(short_labels=True).alias("segment")).agg(
        F.count("*").alias("players"),
        rounded_ratio(F.sum("monetary"), F.count("*"), 2).alias("avg_spend"),
    )


def rfm_segment_migration(
    book: Sportsbook, from_period: Period, to_period: Period
) -> DataFrame:
    """Count player transitions between segments across two periods, with 5 as the best score.

    Each period is scored independently. A player with no bets in a period is inactive for it.
    """
    periods = {"from_segment": from_period, "to_segment": to_period}
    bets = union_all(
        book.placed_in(period).withColumn("side", F.lit(side))
        for side, period in periods.items()
    ).where("user_id IS NOT NULL")

    def pivot_segment(side: str) -> Column:
        segment = F.max(F.when(F.col("side") == side, F.col("segment")))
        return F.coalesce(segment, F.lit(INACTIVE)).alias(side)

    transitions = (
        _compute_rfm_scores(bets, best_is_high=True, groups=["side"])
        .withColumn("segment", segment_from_scores())
        .groupBy("user_id")
        .agg(*map(pivot_segment, periods))
        .groupBy(*periods)
        .agg(F.count("*").alias("players"))
    )
    from_segment_size = F.sum("players").over(Window.partitionBy("from_segment"))
    return transitions.withColumn("share_of_from", F.col("players") / from_segment_size)
