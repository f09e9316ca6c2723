"""Interleave sources to match target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into equal-sized blocks. For a source with weight w, block n is
released at slot floor(n / w) and due before slot ceil((n + 1) / w). Each slot is assigned to the
released block with the earliest deadline, so after any number of slots every source is less than
one block away from its target. The schedule is periodic, so each document's slot can be derived
from a single period. Everything runs as Spark expressions.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import shuffle_partitions
from wagerlake.core.literals import create_small_dataframe
from wagerlake.core.scratch import materialise
from wagerlake.llm.columns import let, pack_rows, unpack_rows

# Limit the size of the single-period schedule, which is broadcast.
MAX_SOURCES = 2000
MAX_PERIOD = 10_000

_LANES_PER_PARTITION = 4


def _document_size(size: Column | None) -> Column:
    return F.greatest(F.length("text") if size is None else size, F.lit(1)).cast(
        "bigint"
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _release_time(block: Column, share: Column, period: int) -> Column:
    return _div(block * period, share)


def _deadline(block: Column, share: Column, period: int) -> Column:
    return _div((block + 1) * period + share - 1, share)


def compute_tempered_shares(
    docs: DataFrame,
    exponent: float = 0.5,
    resolution: int = 1000,
    size: Column | None = None,
) -> dict[str | None, int]:
    """Return integer shares proportional to each source's size raised to ``exponent``.

    An exponent of 1 preserves the corpus proportions, and 0 weights all sources equally. Each share
    is at least 1, and the shares sum to roughly ``resolution``. See ``mix_sources`` for ``size``.
    """
    sizes = (
        docs.groupBy("source").agg(F.sum(_document_size(size))).take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"Group the sources into at most {MAX_SOURCES} before mixing them"
        )
    scale = resolution / (math.fsum(total**exponent for _, total in sizes) or 1)
    return {source: max(1, round(scale * total**exponent)) for source, total in sizes}


def _build_schedule(spark: SparkSession, shares: Sequence[int]) -> DataFrame:
    """Map each source ``number`` and ``turn`` to its ``slot`` within one period.

    Deadline ties are broken by the lowest source number.
    """
    period = sum(shares)
    share_array = F.split(F.lit(",".join(map(str, shares))), ",").cast("array<bigint>")

    def assign_slot(state: Column, slot: Column) -> Column:
        def build_candidate(turn: Column, source_idx: Column) -> Column:
            deadline = _deadline(turn, share_array[source_idx], period).alias(
                "deadline"
            )
            block = F.struct(deadline, source_idx.alias("number"), turn.alias("turn"))
            return F.when(
                _release_time(turn, share_array[source_idx], period) <= slot, block
            )

        def update_state(block: Column) -> Column:
            turns = F.transform(
                state["turns"],
                lambda turn, i: turn + (i == block["number"]).cast("int"),
            )
            return F.struct(
                turns.alias("turns"), F.array_append(state["log"], block).alias("log")
            )

        return let(
            F.array_min(F.transform(state["turns"], build_candidate)), update_state
        )

    initial_state = F.struct(
        F.array_repeat(F.lit(0), len(shares)).alias("turns"),
        F.array()
        .cast("array<struct<deadline: bigint, number: int, turn: int>>")
        .alias("log"),
    )
    log = F.aggregate(
        F.sequence(F.lit(0), F.lit(period - 1)), initial_state, assign_slot
    )["log"]
    slots = spark.range(1, numPartitions=1).select(
        F.posexplode(log).alias("slot", "block")
    )
    return slots.select("block.number", "block.turn", "slot")


def _lane_offsets(docs: DataFrame) -> DataFrame:
    """Return each lane's start offset within its source, and the source's total size."""
    lanes = docs.groupBy("number", "lane").agg(F.sum("size").alias("lane_size"))
    window = Window.partitionBy("number")
    start = F.sum("lane_size").over(window.orderBy("lane")) - F.col("lane_size")
    return lanes.withColumns(
        {"lane_start": start, "source_size": F.sum("lane_size").over(window)}
    )


def mix_sources(
    docs: DataFrame,
    shares: Mapping[str | None, int],
    block_size: int = 16_384,
    total_size: int | None = None,
    max_epochs: int = 8,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture from ``docs`` (doc_id, text, source), weighted by integer ``shares``.

    Sizes are in characters unless ``size`` provides another measure, such as tokens. The mixture's
    ``total_size`` defaults to the combined size of its sources. A source that exceeds its quota is
    truncated. A smaller one is repeated for up to ``max_epochs`` epochs in total, after which its
    slots stay empty.

    Returns one row per document occurrence, with its ``epoch``, its source's ``block``, that
    block's ``release``, ``deadline`` and ``slot``, and a unique ``position`` to use as the sort
    key. Documents are never split and belong to the block in which they start.

    Null is treated as a regular source, and sources without a positive share are excluded. A null
    or empty text has size 1. Duplicate rows count as separate documents. The result depends on
    ``seed`` but not on the input partitioning.
    """
    sources = sorted(
        (name for name in shares if shares[name] > 0), key=lambda s: (s is None, s)
    )
    share_gcd = math.gcd(*(shares[name] for name in sources))
    reduced_shares = [shares[name] // share_gcd for name in sources] or [1]
    period = sum(reduced_shares)
    if len(sources) > MAX_SOURCES or period > MAX_PERIOD:
        raise ValueError(
            f"At most {MAX_SOURCES} shares may add up to at most {MAX_PERIOD}"
        )

    # Split each source into ordered hash ranges (lanes) by the top bits of the shuffle key, so
    # that running totals never require a single task to process an entire source.
    spark = docs.sparkSession
    num_lanes = _LANES_PER_PARTITION * shuffle_partitions(spark)
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    weight_rows = list(zip(sources, range(len(sources)), reduced_shares))
    weights = create_small_dataframe(
        spark, weight_rows, "name string, number int, share bigint"
    )
    packed_docs = (
        pack_rows(
            docs, source=F.col("source"), size=_document_size(size), draw=shuffle_key
        )
        .join(F.broadcast(weights), F.expr("source <=> name"))
        .withColumn("lane", F.shiftright("draw", 64 - num_lanes.bit_length()))
    )
    offsets = materialise(_lane_offsets(packed_docs))
    if total_size is None:
        total_size = offsets.agg(F.sum("lane_size")).first()[0] or 0
    num_slots = -(-total_size // block_size)

    window = Window.partitionBy("number", "lane").orderBy("draw", "size")
    offset = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    share, block = F.col("share"), F.col("block")
    quota = _div(share * num_slots + period - 1, period) * block_size
    last_epoch = F.least(_div(quota, F.col("source_size")), F.lit(max_epochs - 1))
    scheduled_docs = (
        packed_docs.withColumn("before", offset)
        .join(offsets, ["number", "lane"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("start", F.expr("epoch * source_size + lane_start + before"))
        .withColumn("block", _div(F.col("start"), block_size))
        .withColumn("turn", block % share)
        .join(F.broadcast(_build_schedule(spark, reduced_shares)), ["number", "turn"])
        .withColumn("slot", _div(block, share) * period + F.col("slot"))
        .where(F.col("slot") < num_slots)
    )
    return unpack_rows(
        scheduled_docs,
        epoch=F.col("epoch").cast("int"),
        block=block,
        release=_release_time(block, share, period),
        deadline=_deadline(block, share, period),
        slot=F.col("slot"),
        position=F.col("slot") * block_size + F.col("start") % block_size,
    )
