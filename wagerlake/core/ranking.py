"""Exact ranks, ntiles and medians for groups that are too large for one task.

A window function sends a whole group to a single task. These operators range-partition each group,
process the partitions in parallel, and combine them using only per-partition totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.scratch import materialise

# A band is a log-scale bucket about 0.1% wide, so 12 orders of magnitude span 28,000 bands.
_BANDS_PER_LOG_UNIT = 1024


def with_position(
    rows: DataFrame, order_by: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    ``order_by`` should end in a unique column, which also lets the sort split large ties. The
    sorted rows are materialised eagerly, because range partition boundaries can vary between runs.
    Group columns must not be null.
    """
    sorted_df = materialise(
        rows.orderBy(*groups, *order_by).withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*groups, "_slice").agg(
        F.count("*").alias("rows"), F.max("_row").alias("last_row")
    )
    group_window = Window.partitionBy(*groups)
    last_position = F.sum("rows").over(group_window.orderBy("_slice")) - 1
    offsets = partition_stats.select(
        *groups,
        "_slice",
        (last_position - F.col("last_row")).alias("_offset"),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    return sorted_df.join(offsets, [*groups, "_slice"]).select(
        *rows.columns, F.expr("_row + _offset").alias("position"), "group_size"
    )


def ntile_from_position(tiles: int) -> Column:
    """Compute the equivalent of ``ntile(tiles)`` from the columns added by ``with_position``."""
    tile_size = f"(group_size DIV {tiles})"
    remainder = f"(group_size % {tiles})"
    return F.expr(f"""CAST(1 + IF(position < {remainder} * ({tile_size} + 1),
                        position DIV ({tile_size} + 1),
                        (position - {remainder}) DIV {tile_size}) AS INT)""")


def with_tiles(
    rows: DataFrame,
    measures: Mapping[str, Column],
    tiles: int,
    tie_break: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add one ``ntile`` column per integer measure, with the highest values in tile 1.

    Ties are broken by ``tie_break`` (ascending, nulls last), which must be unique within a group.
    All measures share one distributed sort.
    """
    values = F.array(*(measure.cast("bigint") for measure in measures.values()))
    exploded = rows.select("*", F.posexplode(values).alias("_measure", "_value"))
    ranked = with_position(
        exploded, [F.desc("_value"), F.asc_nulls_last(tie_break)], [*groups, "_measure"]
    ).withColumn("_tile", ntile_from_position(tiles))
    return ranked.groupBy(*rows.columns).agg(
        *(
            F.max(F.when(F.col("_measure") == index, F.col("_tile"))).alias(name)
            for index, name in enumerate(measures)
        )
    )


def _log_band(value: Column) -> Column:
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * _BANDS_PER_LOG_UNIT)


def _ntile_boundaries(keys: DataFrame, tiles: int) -> DataFrame:
    """Return the sort ``key`` that starts each tile after the first, per ``scale`` (measure, group).

    Rows are counted in histogram cells of one value and one id band. Running totals locate the few
    cells that contain a tile boundary, and only the rows in those cells are sorted.
    """
    keys = keys.withColumn(
        "cell", F.struct("key.rank", "key.is_last", _log_band(F.col("key.id")))
    )
    cells = (
        keys.groupBy("scale", "cell")
        .count()
        .withColumn("band", _log_band(F.col("cell.rank")))
    )
    group_window = Window.partitionBy("scale")
    bands = cells.groupBy("scale", "band").agg(F.sum("count").alias("rows"))
    bands = bands.select(
        F.struct("scale", "band").alias("slice"),
        (F.sum("rows").over(group_window.orderBy("band")) - F.col("rows")).alias(
            "before_band"
        ),
        F.sum("rows").over(group_window).alias("size"),
    )
    offset_in_band = F.sum("count").over(
        Window.partitionBy("slice").orderBy("cell")
    ) - F.col("count")
    tile_start = f"tile * (size DIV {tiles}) + least(tile, size % {tiles})"
    positions = f"transform(sequence(1, {tiles}), tile -> {tile_start} - before_band - in_band + 1)"
    boundary_cells = (
        cells.withColumn("slice", F.struct("scale", "band"))
        .withColumn("in_band", offset_in_band)
        .join(bands, "slice")
        .selectExpr(
            "scale",
            "cell",
            f"filter({positions}, at -> at BETWEEN 1 AND count) AS places",
        )
        .where("size(places) > 0")
    )
    row_number = F.row_number().over(Window.partitionBy("scale", "cell").orderBy("key"))
    ranked = keys.join(F.broadcast(boundary_cells), ["scale", "cell"]).withColumn(
        "place", row_number
    )
    return ranked.where("array_contains(places, bigint(place))").select("scale", "key")


def with_lazy_tiles(
    rows: DataFrame,
    measures: Mapping[str, Column],
    tiles: int,
    tie_break: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute ``with_tiles`` without materialising, so that views reflect changes to ``rows``.

    This needs more shuffles, though of narrower rows. ``tie_break`` must be numeric. Every row is
    compared with the tile boundaries of all groups, so there should be few groups.
    """

    def build_entry(index: int, measure: Column) -> Column:
        sort_key = F.struct(
            (-measure.cast("bigint")).alias("rank"),
            F.isnull(tie_break).alias("is_last"),
            F.zeroifnull(tie_break).alias("id"),
        )
        group_key = F.struct(F.lit(index).alias("measure"), *groups)
        return F.struct(group_key.alias("scale"), sort_key.alias("key"))

    def assign_tile(entry: Column) -> Column:
        lower_bounds = F.filter(
            "_starts", lambda s: (s.scale == entry.scale) & (s.key <= entry.key)
        )
        return 1 + F.size(lower_bounds)

    entries = {
        name: build_entry(index, measures[name]) for index, name in enumerate(measures)
    }
    boundaries = _ntile_boundaries(
        rows.select(F.inline(F.array(*entries.values()))), tiles
    )
    with_bounds = rows.withColumn(
        "_starts", boundaries.agg(F.collect_list(F.struct("*"))).scalar()
    )
    return with_bounds.withColumns(
        {name: assign_tile(entry) for name, entry in entries.items()}
    ).drop("_starts")


def with_weight_below(
    rows: DataFrame, groups: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the cumulative weight of strictly lower values in each group, and the group's total.

    The new columns are ``weight_below`` and ``group_weight``. Equal values go to one task, so
    pre-aggregate large ties into one weighted row. Values and group columns must not be null.
    """
    banded = materialise(rows.withColumn("_band", _log_band(F.col(value_col))))
    bands = banded.groupBy(*groups, "_band").agg(F.sum(weight_col).alias("band_weight"))
    group_window = Window.partitionBy(*groups)
    offsets = bands.select(
        *groups,
        "_band",
        F.sum("band_weight").over(group_window.orderBy("_band")).alias("_through_band"),
        F.sum("band_weight").over(group_window).alias("group_weight"),
    )
    weight_at_or_above = F.sum(weight_col).over(
        Window.partitionBy(*groups, "_band").orderBy(F.desc(value_col))
    )
    return banded.join(offsets, [*groups, "_band"]).select(
        *rows.columns,
        (F.col("_through_band") - weight_at_or_above).alias("weight_below"),
        "group_weight",
    )


def exact_medians(rows: DataFrame, groups: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median``, ignoring nulls and averaging the middle two for even counts."""
    histogram = (
        rows.where(F.isnotnull(value_col))
        .groupBy(*groups, value_col)
        .agg(F.count("*").alias("n"))
    )
    middle_values = with_weight_below(histogram, groups, value_col, "n").where(
        "group_weight BETWEEN 2 * weight_below AND 2 * (weight_below + n)"
    )
    return middle_values.groupBy(*groups).agg(
        F.avg(F.col(value_col).cast("double")).alias("median")
    )
