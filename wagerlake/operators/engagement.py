"""Active player metrics. A player is active on any day they placed a bet, whatever its status.

Player counts exclude bets with a null user id, but include user ids with no matching account.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.functions.money import to_cents, money_sum
from wagerlake.functions.periods import ALL_TIME, Period, day_of, month_label, month_of
from wagerlake.sources.sportsbook import Sportsbook

# Trailing window lengths in days, keyed by output column name.
ROLLING_WINDOWS = {"dap": 1, "players_7d": 7, "players_30d": 30}


def _placements(book: Sportsbook, period: Period) -> DataFrame:
    return book.placed_in(period).select(
        "user_id", day_of("placed_ts").alias("activity_date")
    )


def active_days(book: Sportsbook, period: Period = ALL_TIME) -> DataFrame:
    """Return one row per user id, including null, with a sorted array of active ``days``.

    The array is bounded by the number of calendar days regardless of bet volume, and partial
    aggregation deduplicates dates before the shuffle.
    """
    return (
        _placements(book, period)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("activity_date")).alias("days"))
    )


def player_activity(book: Sportsbook) -> DataFrame:
    """Aggregate bet count and total stake per player and day. Null user ids form one group."""
    return book.bets.groupBy("user_id", day_of("placed_ts").alias("activity_date")).agg(
        F.count("*").alias("bets_placed"),
        money_sum(to_cents("stake")).alias("total_staked"),
    )


def daily_active_players(book: Sportsbook, period: Period = ALL_TIME) -> DataFrame:
    """Count distinct players (``dap``) for each day with at least one bet."""
    return (
        _placements(book, period)
        .groupBy("activity_date")
        .agg(F.count_distinct("user_id").alias("dap"))
    )


def weekly_active_players(book: Sportsbook, period: Period = ALL_TIME) -> DataFrame:
    """Count distinct players per ISO week. ``week_start`` is the week's first day with a bet."""
    return (
        _placements(book, period)
        .groupBy(F.trunc("activity_date", "week").alias("monday"))
        .agg(
            F.min("activity_date").alias("week_start"),
            F.count_distinct("user_id").alias("weekly_active_players"),
        )
        .selectExpr(
            "extract(YEAROFWEEK FROM monday) * 100 + weekofyear(monday) AS iso_year_week",
            "week_start",
            "weekly_active_players",
        )
    )


def monthly_active_players(book: Sportsbook, period: Period = ALL_TIME) -> DataFrame:
    """Count distinct players for each calendar month with at least one bet."""
    return (
        _placements(book, period)
        .groupBy(month_of("activity_date").alias("month"))
        .agg(F.count_distinct("user_id").alias("monthly_active_players"))
        .select(month_label("month").alias("year_month"), "monthly_active_players")
    )


def rolling_active_players(
    book: Sportsbook, start_date: date, end_date: date
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active player counts and stickiness for every day.

    Each active day is forward-filled until the player's next one, so a player is counted at most
    once per date, by their latest activity. This allows simple sums instead of distinct counts
    over overlapping windows.
    """
    max_window = max(ROLLING_WINDOWS.values())
    players = active_days(
        book, Period.days(start_date - timedelta(days=max_window - 1), end_date)
    )
    activity_intervals = (
        players.where("user_id IS NOT NULL")
        .withColumn("next_days", F.slice("days", 2, F.size("days")))
        .select(F.inline(F.arrays_zip("days", "next_days")).alias("day", "next_day"))
        .groupBy(
            "day",
            F.least(F.datediff("next_day", "day"), F.lit(max_window)).alias("lasts"),
        )
        .agg(F.count("*").alias("players"))
    )
    last_seen = activity_intervals.select(
        "day",
        "players",
        F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)).alias("days_ago"),
    ).select(
        F.date_add("day", "days_ago").alias("activity_date"), "days_ago", "players"
    )
    date_spine = book.spark.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("activity_date")
    )

    def count_active_within(days: int) -> Column:
        return F.sum(F.when(F.col("days_ago") < days, F.col("players")).otherwise(0))

    return (
        union_all(
            [
                last_seen.where(F.col("activity_date").between(start_date, end_date)),
                date_spine,
            ]
        )
        .groupBy("activity_date")
        .agg(
            *(
                count_active_within(days).alias(name)
                for name, days in ROLLING_WINDOWS.items()
            )
        )
        .withColumn("stickiness", F.try_divide("dap", "players_30d"))
    )
