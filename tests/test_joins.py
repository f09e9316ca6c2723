"""Tests that dimension joins match plain joins and distribute hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, physical_plan
from wagerlake.core.id_sets import (
    build_id_filter,
    count_excess_rows,
    semi_join_ids,
    anti_join_ids,
)
from wagerlake.core.joins import (
    repartition_by_key,
    fits_broadcast,
    find_hot_keys,
    join_dimension,
    may_have_large_groups,
    sample_key_frequencies,
)
from wagerlake.core.literals import create_small_dataframe

NUM_ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Skewed facts: a third of rows are identical, a tenth have null keys, and some are unmatched."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 != 0 THEN id % 1100 END"
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        f"{key_expr} AS key", "id % 3 AS amount"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(2000).selectExpr("id % 1000 AS key", "id AS label")


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(without_broadcasts, facts, dimension, how):
    expected_df = facts.join(dimension, "key", how)
    assert Counter(join_dimension(facts, dimension, "key", how).collect()) == Counter(
        expected_df.collect()
    )


def test_sampling_detects_hot_keys(without_broadcasts, facts):
    salt_buckets = find_hot_keys(facts, "key")
    assert (
        list(salt_buckets) == [7, None] and salt_buckets[7] == 32 > salt_buckets[None]
    )


def test_multi_column_sampling_finds_same_hot_keys_as_single_column(
    without_broadcasts, facts
):
    sample_key_frequencies(facts, "key", "amount")
    for key in ("key", "amount"):
        assert find_hot_keys(facts, key) == find_hot_keys(facts.select("*"), key) != {}


def test_hot_keys_are_detected_after_building_id_filter(without_broadcasts, facts):
    build_id_filter(facts, "key")
    assert list(find_hot_keys(facts, "key")) == [7, None]


def test_more_shuffle_partitions_lower_hot_key_threshold(
    spark, without_broadcasts, settings
):
    df = spark.range(10_000_000).selectExpr("greatest(id, 4000) AS id")
    settings({"spark.sql.shuffle.partitions": "20000"})
    assert find_hot_keys(df, "id").keys() == {4000}


def test_join_supports_map_columns_and_dotted_column_names(
    without_broadcasts, facts, dimension
):
    extended_df = facts.withColumns(
        {"a.b": F.lit(1), "tags": F.create_map(F.lit(1), F.lit(2))}
    )
    assert (
        join_dimension(extended_df, dimension, "key").count()
        == facts.join(dimension, "key").count()
    )


def test_large_group_is_detected_below_hot_key_threshold(spark, without_broadcasts):
    ids_df = spark.range(10_000_000)
    skewed_df = ids_df.selectExpr("greatest(id, 4000) AS id")
    assert not may_have_large_groups(ids_df, "id")
    assert (
        may_have_large_groups(skewed_df, "id") and find_hot_keys(skewed_df, "id") == {}
    )


def test_hot_keys_are_split_across_partitions(
    without_broadcasts, settings, facts, dimension
):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert largest_partition_fraction(facts.join(dimension, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(join_dimension(facts, dimension, "key", "left"))
        < 1 / 5
    )
    assert (
        largest_partition_fraction(repartition_by_key(facts, "key", skew_of=facts))
        < 1 / 5
    )


def test_fits_broadcast_respects_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8000"})
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(1001))
    assert fits_broadcast(spark.range(500).join(spark.range(500), "id"))
    assert not fits_broadcast(spark.range(501).join(spark.range(500), "id"))


def test_id_set_operations_match_distinct_and_plain_joins(spark, without_broadcasts):
    edge_cases_df = spark.tvf.explode(
        F.lit([-(2**63), 2**63 - 1, 2**63 - 1, 63, None])
    ).toDF("id")
    ids_df = spark.range(-200, 200, 3).union(spark.range(0, 100)).union(edge_cases_df)
    assert (
        count_excess_rows(ids_df, "id").first().surplus
        == ids_df.count() - ids_df.dropna().distinct().count()
    )
    range_df = spark.range(-300, 300)
    assert_rows_equal(
        anti_join_ids(range_df, ids_df, "id"),
        range_df.join(ids_df, "id", "left_anti").collect(),
    )
    for left_df, right_df in [(ids_df, range_df), (range_df, ids_df), (ids_df, ids_df)]:
        assert_rows_equal(
            semi_join_ids(left_df, right_df, "id"),
            left_df.join(right_df, "id", "semi").collect(),
        )


def test_ids_above_threshold_are_broadcast_as_bitmaps(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    plan = physical_plan(semi_join_ids(spark.range(10**9), spark.range(500_000), "id"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("hashpartitioning") == 1, "only building the bitmaps may shuffle"


def test_sparse_id_filter_prunes_facts_without_shuffle(spark, settings):
    facts_df = spark.range(100_000)
    ids_df = spark.range(1000, 90_000, 7)
    pruned_df = facts_df.transform(build_id_filter(ids_df, "id"))
    assert "hashpartitioning" not in physical_plan(pruned_df)
    assert_rows_equal(pruned_df, ids_df.collect())
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert facts_df.transform(build_id_filter(ids_df, "id")).count() == len(
        range(960, 90_048)
    )


def test_rejects_join_types_incompatible_with_salting(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        join_dimension(facts, dimension, "key", "full")


@pytest.mark.parametrize(
    "ids", [[], [None], [-(2**63), -1, None, 2**63 - 1], range(0, 10**6, 999)]
)
def test_id_filter_has_no_false_negatives(spark, without_broadcasts, ids):
    ids_df = create_small_dataframe(spark, list(zip(ids)), "id bigint")
    assert_rows_equal(
        ids_df.transform(build_id_filter(ids_df, "id")), ids_df.dropna().collect()
    )
