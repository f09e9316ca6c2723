"""Cluster rows by time or ID, and prune reads to the days or IDs that a batch affects."""

from collections.abc import Callable
from functools import cache, reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.id_sets import build_id_filter
from wagerlake.core.joins import fits_broadcast
from wagerlake.core.scratch import materialise

Transform = Callable[[DataFrame], DataFrame]

SLOTS_PER_DAY = 48

# Above this many day ranges, the oldest are merged into a single range, including any gaps.
_MAX_RANGES = 64


def cluster_by_slot(df: DataFrame, slot_col: str) -> DataFrame:
    """Cluster rows by 30-minute slot so that scans can skip the Parquet pages of other days."""
    with_day = df.withColumn("_day", F.floor(F.col(slot_col) / SLOTS_PER_DAY))
    return (
        with_day.hint("rebalance", "_day").drop("_day").sortWithinPartitions(slot_col)
    )


def build_day_range_predicate(
    batch: DataFrame, slot: Column, start_col: str, end_col: str
) -> Column:
    """Build a predicate for stored rows whose slot range overlaps or adjoins a day in the batch."""
    batch_days = (
        batch.select(F.floor(slot / SLOTS_PER_DAY)).dropna().distinct().collect()
    )
    indexed_days = enumerate(sorted(day for (day,) in batch_days))
    day_ranges = [
        [day for _, day in group]
        for _, group in groupby(indexed_days, lambda pair: pair[1] - pair[0])
    ]
    if len(day_ranges) > _MAX_RANGES:
        day_ranges[: 1 - _MAX_RANGES] = [day_ranges[0] + day_ranges[-_MAX_RANGES]]
    bounds = (
        (days[0] * SLOTS_PER_DAY - 1, (days[-1] + 1) * SLOTS_PER_DAY)
        for days in day_ranges
    )
    overlaps = (
        (F.col(end_col) >= lower) & (F.col(start_col) <= upper)
        for lower, upper in bounds
    )
    return reduce(or_, overlaps, F.lit(False))


def cluster_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Materialise ``df`` clustered into large contiguous ID ranges so scans can skip other IDs."""
    bucketed = df.withColumn("_run", F.shiftright(id_col, 20))
    return materialise(
        bucketed.hint("rebalance", "_run").drop("_run").sortWithinPartitions(id_col)
    )


def build_id_range_filter(batch: DataFrame, id_col: str) -> Transform:
    """Build a transform that prunes a large table to a superset of the batch's IDs."""
    get_id_filter = cache(lambda: build_id_filter(batch, id_col))
    return lambda df: df if fits_broadcast(df) else df.transform(get_id_filter())
