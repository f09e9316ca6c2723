"""Tests that distributed ranking matches the single-task window functions it replaces."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from wagerlake.core.ranking import (
    exact_medians,
    with_lazy_tiles,
    with_position,
    with_tiles,
    with_weight_below,
)


@pytest.fixture(autouse=True)
def many_slices(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def values(spark, num_rows):
    """Build one large and one small group with many ties, negative values and one null ID."""
    return spark.range(num_rows).selectExpr(
        "nullif(id, 2) AS id",
        "IF(id % 10 = 9, 'small', 'large') AS team",
        "IF(id % 3 = 0, 0, hash(id) % 50) AS tied",
        "bigint(hash(id)) AS spread",
    )


def test_positions_match_row_number(spark):
    df = values(spark, 1500)
    window = Window.partitionBy("team")
    expected = df.select(
        "*",
        F.row_number().over(window.orderBy("tied", "id")) - 1,
        F.count("*").over(window),
    )
    assert_rows_equal(with_position(df, ["tied", "id"], ["team"]), expected.collect())


@pytest.mark.parametrize("count", [0, 1, 3, 5, 7, 13, 1503])
@pytest.mark.parametrize("add_tiles", [with_tiles, with_lazy_tiles])
def test_tiles_match_ntile(spark, add_tiles, count):
    df = values(spark, count)

    def ntile(column):
        window = Window.partitionBy("team").orderBy(
            F.desc(column), F.asc_nulls_last("id")
        )
        return F.ntile(5).over(window)

    actual = add_tiles(
        df, {"a": F.col("tied"), "b": F.col("spread")}, 5, "id", ["team"]
    )
    assert_rows_equal(actual, df.select("*", ntile("tied"), ntile("spread")).collect())


@pytest.mark.parametrize("value", ["tied", "spread"])
def test_weight_below_excludes_ties(spark, value):
    df = values(spark, 900).withColumn("weight", F.lit(2))
    window = Window.partitionBy("team")
    weight_below = 2 * (F.rank().over(window.orderBy(value)) - 1)
    expected = df.select("*", weight_below, F.sum("weight").over(window))
    assert_rows_equal(
        with_weight_below(df, ["team"], value, "weight"), expected.collect()
    )


@pytest.mark.parametrize(
    "count, value", [(1, "spread"), (20, "spread"), (901, "tied"), (90, "id")]
)
def test_medians_are_exact(spark, count, value):
    df = values(spark, count)
    expected = df.groupBy("team").agg(F.median(value))
    assert_rows_equal(exact_medians(df, ["team"], value), expected.collect())
