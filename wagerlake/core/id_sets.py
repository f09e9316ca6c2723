"""Exact sets of row ids, stored as one bitmap per block of 64 consecutive ids.

Database ids are sequential, so a bitmap set needs 1/64 of the rows that ``distinct`` returns.
Sparse ids give the same results at about the cost of ``distinct``.
"""

from collections.abc import Callable
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import (
    LARGE_GROUP_ROWS,
    broadcast_limit,
    fits_broadcast,
    join_dimension,
    mark_no_large_groups,
)
from wagerlake.core.scratch import materialise

# Number of grid cells used to detect id gaps, and the maximum ranges pushed down to a scan.
_RANGE_CELLS = 4096
_MAX_RANGES = 16


def _with_block_id(df: DataFrame, id_col: str) -> DataFrame:
    return df.withColumn("_block", F.shiftright(id_col, 6))


def _bit_mask(id_col: str) -> Column:
    return F.expr(f"shiftleft(1L, int({id_col} & 63))")


def _is_member(id_col: str) -> Column:
    return F.zeroifnull("_bits").bitwiseAND(_bit_mask(id_col)) != 0


def _build_bitmaps(df: DataFrame, id_col: str) -> DataFrame:
    blocks = _with_block_id(df, id_col).groupBy("_block")
    return blocks.agg(
        F.bit_or(_bit_mask(id_col)).alias("_bits"), F.count("*").alias("_rows")
    )


def count_excess_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row with ``surplus``: the row count minus the number of distinct non-null ids."""
    excess_rows = F.sum(F.col("_rows") - F.zeroifnull(F.bit_count("_bits")))
    return _build_bitmaps(df, id_col).agg(F.zeroifnull(excess_rows).alias("surplus"))


def semi_join_ids(facts: DataFrame, parent: DataFrame, id_col: str) -> DataFrame:
    """Left semi join ``facts`` to their ``parent`` table on ``id_col``.

    An id set too large to broadcast often fits as bitmaps, which avoids shuffling the facts.
    """
    ids = parent.select(id_col)
    if fits_broadcast(ids):
        return join_dimension(facts, ids, id_col, "left_semi")
    # Materialise only to measure size. The joined bitmaps stay lazy so they reflect table changes.
    bitmaps = _build_bitmaps(ids, id_col).drop("_rows")
    facts_with_block = _with_block_id(facts, id_col)
    if broadcast_limit(facts.sparkSession) > 0 and fits_broadcast(materialise(bitmaps)):
        joined = facts_with_block.join(F.broadcast(bitmaps), "_block")
    else:
        joined = join_dimension(facts_with_block, bitmaps, "_block")
    return joined.where(_is_member(id_col)).select(*facts.columns)


def _covering_id_ranges(
    bitmaps: DataFrame, min_block: int | None, max_block: int | None
) -> list[tuple[int, int]]:
    """Return up to ``_MAX_RANGES`` ranges that cover all bitmap ids and skip the widest gaps.

    ``min_block`` and ``max_block`` are ``None`` if there are no ids.
    """
    if min_block is None:
        return []
    cell_width = (max_block - min_block) // _RANGE_CELLS + 1
    cells = bitmaps.dropna().groupBy(
        F.expr(f"(_block - ({min_block})) DIV {cell_width}")
    )
    spans = sorted(
        row[1:] for row in cells.agg(F.min("_block"), F.max("_block")).collect()
    )
    gaps = [(end, start) for (_, end), (start, _) in pairwise(spans) if start > end + 1]
    widest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [min_block, *chain(*widest_gaps), max_block]
    return [
        (first * 64, last * 64 + 63) for first, last in zip(bounds[::2], bounds[1::2])
    ]


def build_id_filter(
    reference_df: DataFrame, id_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a best-effort, shuffle-free filter that drops rows whose id is not in ``reference_df``.

    ``reference_df`` is scanned once, eagerly. Its id ranges are pushed down to the input's scan,
    and its bitmaps drop the remaining unmatched rows if they are small enough to broadcast. The
    same pass usually rules out heavily duplicated ids, so joins can skip sampling ``reference_df``.
    """
    is_large_block = (F.col("_rows") >= LARGE_GROUP_ROWS).alias("_is_crowded")
    bitmaps = materialise(
        _build_bitmaps(reference_df, id_col).select("_block", "_bits", is_large_block)
    )
    summary = bitmaps.selectExpr("min(_block)", "max(_block)", "bool_or(_is_crowded)")
    min_block, max_block, has_large_blocks = summary.first()
    if not has_large_blocks:
        mark_no_large_groups(reference_df, id_col)
    ranges = (
        F.col(id_col).between(*bounds)
        for bounds in _covering_id_ranges(bitmaps, min_block, max_block)
    )
    in_range = reduce(or_, ranges, F.lit(False))

    def prune(df: DataFrame) -> DataFrame:
        if not fits_broadcast(bitmaps):
            return df.where(in_range)
        joined = _with_block_id(df.where(in_range), id_col).join(
            F.broadcast(bitmaps), "_block"
        )
        return joined.where(_is_member(id_col)).select(*df.columns)

    return prune


def anti_join_ids(df: DataFrame, reference_df: DataFrame, id_col: str) -> DataFrame:
    """Left anti join ``df``, whose ids are unique, to a much larger ``reference_df``."""
    joined = _with_block_id(df, id_col).join(
        _build_bitmaps(reference_df, id_col), "_block", "left"
    )
    return joined.where(~_is_member(id_col)).select(*df.columns)
