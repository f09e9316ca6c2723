"""Match a stream of deposits to the bets that follow them.

A stream-stream join would emit every deposit-bet pair, which grows quadratically with a busy
account's traffic, and without a watermark it could not report unmatched deposits. Instead, both
streams are appended to one timeline table, and each batch recomputes the affected 30-minute slots.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import repartition_by_size, union_all
from wagerlake.core.scratch import cached
from wagerlake.functions.betting import is_completed_deposit
from wagerlake.functions.periods import time_bucket
from wagerlake.streaming.runner import LiveTable, Runner
from wagerlake.streaming.touched import cluster_by_slot, build_day_range_predicate

PLAY_WINDOW_MINUTES = 30

_USER_SLOT_KEY = ["user_id", "slot"]


def _explode_to_window_slots(deposits: DataFrame) -> DataFrame:
    """Explode each deposit into both slots its window overlaps, keeping its own in ``home_slot``."""
    return deposits.withColumn("home_slot", F.col("slot")).withColumn(
        "slot", F.explode(F.expr("array(slot, slot + 1)"))
    )


def _restore_home_slot(df: DataFrame) -> DataFrame:
    return df.drop("slot").withColumnRenamed("home_slot", "slot")


def _select_deposits(events: DataFrame) -> DataFrame:
    return (
        events.where("transaction_id IS NOT NULL")
        .dropna(subset=_USER_SLOT_KEY)
        .drop("bet_id")
    )


def _get_affected_deposits(batch: DataFrame, deposits: DataFrame) -> DataFrame:
    """Return each deposit once per slot of its window in which the batch has a row for its user."""
    user_slots = batch.select(*_USER_SLOT_KEY).distinct()
    return _restore_home_slot(
        _explode_to_window_slots(deposits).join(user_slots, _USER_SLOT_KEY, "left_semi")
    )


def _union_candidate_bets(deposits: DataFrame, events: DataFrame) -> DataFrame:
    """Union deposits with the user's bets from the same or next slot, keyed by deposit slot."""
    bets = events.where("bet_id IS NOT NULL").select(*_USER_SLOT_KEY, "at", "bet_id")
    user_slots = _explode_to_window_slots(deposits.select(*_USER_SLOT_KEY).distinct())
    return union_all(
        [deposits, _restore_home_slot(bets.join(user_slots, _USER_SLOT_KEY))]
    )


def _count_bets_in_window(events: DataFrame) -> DataFrame:
    """Count the distinct bets in each deposit's window with a running sum in reverse time order.

    A bet adds 1 at its placement time and subtracts 1 where it leaves the window or an earlier row
    of the same bet supersedes it. Duplicate deposits and bets count once. Events already
    partitioned by user and slot are not shuffled again.
    """
    event_window = Window.partitionBy(
        *_USER_SLOT_KEY, "bet_id", "transaction_id", "amount"
    ).orderBy("at")
    cutoff_ts = F.expr(f"at - INTERVAL {PLAY_WINDOW_MINUTES} MINUTES 1 MICROSECOND")
    deltas = (
        events.withColumn("earlier_at", F.lag("at").over(event_window))
        .where("at IS DISTINCT FROM earlier_at")
        .withColumn("until", F.greatest("earlier_at", cutoff_ts))
        .withColumn(
            "step", F.explode(F.expr("IF(bet_id IS NULL, array(0), array(1, -1))"))
        )
        .withColumn("at", F.expr("IF(step < 0, until, at)"))
    )
    reverse_time_window = Window.partitionBy(*_USER_SLOT_KEY).orderBy(F.desc("at"))
    running_counts = deltas.select(
        "*",
        F.sum("step").over(reverse_time_window).alias("bets"),
        F.min(F.expr("IF(step > 0, at, NULL)"))
        .over(reverse_time_window)
        .alias("next_bet_ts"),
    )
    return running_counts.where("transaction_id IS NOT NULL").selectExpr(
        "transaction_id",
        "user_id",
        "amount",
        "bets",
        "IF(bets > 0, next_bet_ts, NULL) AS first_bet_ts",
    )


def track_deposit_play(
    runner: Runner, payments: DataFrame, bets: DataFrame
) -> LiveTable:
    """Track the bet count and first bet time in the 30 minutes after each completed deposit."""
    timeline = runner.warehouse.table(
        "live_deposit_timeline", order=["slot", "user_id"]
    )
    results = runner.warehouse.table("live_deposit_play", key=["transaction_id"])

    def process_batch(batch: DataFrame, tag: str) -> None:
        with cached(batch.distinct()) as new_events:
            relevant_events, affected = new_events, _select_deposits(new_events)
            # Read the timeline before appending so that the snapshot excludes this batch.
            if timeline.exists():
                day_predicate = build_day_range_predicate(
                    new_events, F.col("slot"), "slot", "slot"
                )
                stored = timeline.read(batch.schema).where(day_predicate)
                relevant_events = union_all([relevant_events, stored])
                affected = union_all(
                    [
                        affected,
                        _get_affected_deposits(new_events, _select_deposits(stored)),
                    ]
                )
            timeline.append(cluster_by_slot(new_events, "slot"), tag)
            with cached(affected) as affected_deposits:
                candidates = _union_candidate_bets(affected_deposits, relevant_events)
                partitioned = repartition_by_size(
                    candidates, _USER_SLOT_KEY, size_of=[batch, affected_deposits]
                )
                results.upsert(_count_bets_in_window(partitioned), tag)

    deposits = payments.where(is_completed_deposit()).selectExpr(
        "user_id", "created_ts AS at", "transaction_id", "amount"
    )
    placed_bets = bets.where("user_id IS NOT NULL").selectExpr(
        "user_id", "placed_ts AS at", "bet_id"
    )
    events = union_all([deposits, placed_bets]).withColumn(
        "slot", time_bucket("at", PLAY_WINDOW_MINUTES)
    )
    return LiveTable(
        runner.for_each_batch("live_deposit_play", events, process_batch), results.read
    )
