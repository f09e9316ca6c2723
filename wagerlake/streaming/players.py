"""Streaming jobs for active players and betting sessions.

A late bet can invalidate an earlier result by moving a player's first active day or merging two
sessions. Streaming aggregates cannot retract rows, so each batch is merged with the stored result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.core.scratch import cached
from wagerlake.functions.money import cents_to_decimal, to_cents
from wagerlake.functions.periods import day_of, time_bucket
from wagerlake.streaming.runner import LiveTable, Runner, deduplicate_stream
from wagerlake.streaming.touched import (
    cluster_by_slot,
    build_day_range_predicate,
    build_id_range_filter,
)

SESSION_GAP_MINUTES = 30


def _get_first_day_changes(
    activity: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Return players whose ``first_day`` is new or earlier, with the previous value in ``was``."""
    earliest = activity.groupBy("user_id").agg(
        F.min("activity_date").alias("first_day")
    )
    if existing is None:
        return earliest.withColumn("was", F.lit(None).cast("date"))
    return earliest.join(
        existing.withColumnRenamed("first_day", "was"), "user_id", "left"
    ).where("was IS NULL OR first_day < was")


def _compute_daily_deltas(
    activity: DataFrame, first_day_changes: DataFrame
) -> DataFrame:
    """Compute daily ``dap`` and ``new_players`` deltas from new activity and first-day changes."""
    new_player_deltas = first_day_changes.selectExpr(
        "stack(2, first_day, 1, was, -1) AS (activity_date, new_players)"
    )
    return union_all(
        [activity.selectExpr("activity_date", "1 AS dap"), new_player_deltas.dropna()]
    )


def track_active_players(runner: Runner, bets: DataFrame) -> LiveTable:
    """Track active, new and returning players per day."""
    first_days = runner.warehouse.table(
        "live_first_days", key=["user_id"], order=["user_id"]
    )
    daily_counts = runner.warehouse.table("live_active_players")

    def process_batch(batch: DataFrame, tag: str) -> None:
        with cached(batch) as activity:
            user_filter = build_id_range_filter(activity, "user_id")
            existing = (
                first_days.read(narrow=user_filter) if first_days.exists() else None
            )
            first_day_changes = _get_first_day_changes(activity, existing)
            parts = [
                _compute_daily_deltas(activity, first_day_changes),
                *([daily_counts.read()] if daily_counts.exists() else []),
            ]
            totals = (
                union_all(parts)
                .groupBy("activity_date")
                .agg(
                    *(
                        F.zeroifnull(F.sum(name)).alias(name)
                        for name in ("dap", "new_players")
                    )
                )
                .withColumn("returning_players", F.expr("dap - new_players"))
            )
            # Write the daily counts first, as they depend on the pre-batch state of first_days.
            daily_counts.replace(totals, tag)
            first_days.upsert(first_day_changes.drop("was"), tag)

    placed_bets = bets.where("user_id IS NOT NULL").withColumn(
        "activity_date", day_of("placed_ts")
    )
    new_activity = deduplicate_stream(placed_bets.select("user_id", "activity_date"))
    return LiveTable(
        runner.for_each_batch("live_active_players", new_activity, process_batch),
        daily_counts.read,
    )


def _aggregate_bets_by_slot(bets: DataFrame) -> DataFrame:
    """Aggregate bets by player and slot. A slot is one session gap long, so never spans sessions."""
    return (
        bets.groupBy(
            "user_id", time_bucket("placed_ts", SESSION_GAP_MINUTES).alias("slot")
        )
        .agg(
            F.min("placed_ts").alias("session_start"),
            F.max("placed_ts").alias("session_end"),
            F.count("*").alias("bets"),
            F.sum(to_cents("stake")).alias("stake_cents"),
        )
        .drop("slot")
    )


def _compute_session_changes(partial_sessions: DataFrame) -> DataFrame:
    """Merge stored sessions with new partial sessions and return the rows to upsert.

    These are the sessions with new bets, plus tombstones (``absorbed``) for stored sessions that
    were merged into one with an earlier start.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    is_session_start = F.coalesce(
        F.col("session_start") > previous_end + gap, F.lit(True)
    )
    session_window = Window.partitionBy("user_id", "opened")
    return (
        partial_sessions.withColumn("opens", is_session_start)
        .withColumn(
            "opened", F.max(F.expr("IF(opens, session_start, NULL)")).over(user_window)
        )
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "bets": F.sum("bets").over(session_window),
                "stake_cents": F.sum("stake_cents").over(session_window),
                "has_grown": F.max("is_new").over(session_window),
                "absorbed": F.expr("NOT is_new AND session_start > opened"),
            }
        )
        .where("(opens AND has_grown) OR absorbed")
        .select(
            "user_id", "session_start", "session_end", "bets", "stake_cents", "absorbed"
        )
    )


def track_sessions(runner: Runner, bets: DataFrame) -> LiveTable:
    """Sessionise each player's bets, allowing at most 30 minutes between consecutive bets.

    Bets are pre-aggregated into 30-minute slots to limit skew: even the busiest account sends at
    most 48 rows per day to the task that sorts them. Each batch is merged only with the stored
    sessions around the days it covers.
    """
    table = runner.warehouse.table(
        "live_sessions",
        key=["user_id", "session_start"],
        order=["last_slot", "user_id"],
    )

    def read_stored_sessions() -> DataFrame:
        return table.read().where("NOT absorbed")

    def process_batch(batch: DataFrame, tag: str) -> None:
        partial_sessions = _aggregate_bets_by_slot(batch).withColumn(
            "is_new", F.lit(True)
        )
        if table.exists():
            slot = time_bucket("placed_ts", SESSION_GAP_MINUTES)
            candidates = read_stored_sessions().where(
                build_day_range_predicate(batch, slot, "first_slot", "last_slot")
            )
            affected = candidates.join(
                batch.select("user_id").distinct(), "user_id", "left_semi"
            )
            partial_sessions = union_all(
                [partial_sessions, affected.withColumn("is_new", F.lit(False))]
            )
        boundaries = {"first_slot": "session_start", "last_slot": "session_end"}
        slot_cols = {
            name: time_bucket(ts_col, SESSION_GAP_MINUTES)
            for name, ts_col in boundaries.items()
        }
        table.upsert(
            cluster_by_slot(
                _compute_session_changes(partial_sessions).withColumns(slot_cols),
                "last_slot",
            ),
            tag,
        )

    def read_session_summaries() -> DataFrame:
        total_staked = cents_to_decimal("stake_cents").alias("total_staked")
        return read_stored_sessions().select(
            "user_id", "session_start", "session_end", "bets", total_staked
        )

    placed_bets = bets.where("user_id IS NOT NULL").select(
        "user_id", "placed_ts", "stake"
    )
    return LiveTable(
        runner.for_each_batch("live_sessions", placed_bets, process_batch),
        read_session_summaries,
    )
