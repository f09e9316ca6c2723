"""Skew-aware joins and partitioning.

Pre-aggregate skewed keys before joining where possible, and use ``join_dimension`` otherwise.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.core.scratch import materialise

# A key is hot if it alone fills half of a shuffle partition, so there are never more than twice
# as many hot keys as partitions. Each is salted into buckets of at most 1/8 of a partition.
_HOT_KEYS_PER_PARTITION = 2
_SALT_BUCKETS_PER_PARTITION = 8

# Rows in sorts and hash tables take about 30x their on-disk size, so a task that buffers its rows
# gets a fraction of an input split. Above the task limit, spilling is cheaper than adding tasks.
_TASKS_PER_SPLIT = 16
_MAX_TASKS = 2**15

LARGE_GROUP_ROWS = 1000
_SAMPLE_FRACTION = 0.01

# Relative frequencies of large groups for each live DataFrame, keyed by (column, partition count).
# This affects only the physical plan, never the results.
_key_frequency_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimated_plan_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _source_table_bytes(rows: DataFrame) -> int:
    tables = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        tables.apply(index).stats().sizeInBytes() for index in range(tables.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark estimates a join's size as the product of its inputs, which greatly overestimates a chain
    of child-to-parent joins. Such a chain is no larger than its source tables combined, so the
    smaller of the two estimates is used.
    """
    return min(
        _estimated_plan_bytes(rows), _source_table_bytes(rows)
    ) <= broadcast_limit(rows.sparkSession)


def _top_key_frequencies(
    sample: DataFrame, key: str, limit: int
) -> dict[object, float]:
    """Estimate the relative frequency of the top ``limit`` key values, ignoring small groups."""
    top_counts = (
        sample.rollup(key)
        .agg(F.count("*").alias("rows"), F.grouping(key).alias("is_total"))
        .where(F.col("rows") >= round(LARGE_GROUP_ROWS * _SAMPLE_FRACTION))
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .take(limit + 1)
    )
    return {row[key]: row["rows"] / top_counts[0]["rows"] for row in top_counts[1:]}


def sample_key_frequencies(rows: DataFrame, *keys: str) -> None:
    """Sample all ``keys`` in a single scan and cache the frequencies of their large groups.

    Joins do this automatically, one key at a time. Call it before joining a table on several keys.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    cache = _key_frequency_cache.setdefault(rows, {})
    uncached_keys = [key for key in keys if (key, num_partitions) not in cache]
    if not uncached_keys:
        return
    sample = rows.select(uncached_keys).sample(_SAMPLE_FRACTION, seed=0)
    if len(uncached_keys) > 1:
        sample = materialise(sample)
    for key in uncached_keys:
        cache[key, num_partitions] = _top_key_frequencies(
            sample, key, _HOT_KEYS_PER_PARTITION * num_partitions
        )


def mark_no_large_groups(rows: DataFrame, key: str) -> None:
    """Record that ``key`` is known to have no large groups, so later joins skip sampling."""
    _key_frequency_cache.setdefault(rows, {})[
        key, shuffle_partitions(rows.sparkSession)
    ] = {}


def _get_large_groups(rows: DataFrame, key: str) -> dict[object, float]:
    sample_key_frequencies(rows, key)
    return _key_frequency_cache[rows][key, shuffle_partitions(rows.sparkSession)]


def find_hot_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """Map each hot value of ``key`` to its number of salt buckets.

    A table small enough to broadcast is treated as having no hot keys.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    frequencies = {} if fits_broadcast(rows) else _get_large_groups(rows, key)
    return {
        value: 2
        ** math.ceil(
            math.log2(frequency * num_partitions * _SALT_BUCKETS_PER_PARTITION)
        )
        for value, frequency in frequencies.items()
        if frequency * num_partitions * _HOT_KEYS_PER_PARTITION >= 1
    }


def may_have_large_groups(rows: DataFrame, key: str) -> bool:
    """Return whether a key may have thousands of rows. Small tables return True without sampling."""
    return fits_broadcast(rows) or bool(_get_large_groups(rows, key))


def _salt_bucket_count(key: str, hot_keys: Mapping[object, int]) -> Column:
    """Return the salt bucket count for each row's key. Keys with equal counts share one ``isin``."""
    num_buckets = F.when(F.isnull(key), hot_keys.get(None, 1))
    for count in sorted(set(hot_keys.values())):
        values = [
            value
            for value in hot_keys
            if value is not None and hot_keys[value] == count
        ]
        num_buckets = num_buckets.when(F.col(key).isin(values), count)
    return num_buckets.otherwise(1)


def _row_hash(rows: DataFrame) -> Column:
    """Hash each row with its partition id, to distinguish duplicates in different partitions.

    Unlike a random number, the hash is deterministic across task retries.
    """
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in hashable_cols]
    return F.hash(F.spark_partition_id(), *quoted_cols)


def _estimate_partition_count(
    spark: SparkSession, tables: Sequence[DataFrame]
) -> int | None:
    """Estimate a partition count from the tables' on-disk size, or ``None`` to let Spark choose.

    Without an explicit count, AQE coalesces partitions by compressed size, which puts millions of
    narrow rows in each task. The choice is left to Spark only when one task per core is enough.
    """
    default_partitions = shuffle_partitions(spark)
    source_bytes = sum(map(_source_table_bytes, tables))
    size_is_unknown = source_bytes >= spark._jconf.defaultSizeInBytes()
    if size_is_unknown:
        return default_partitions
    num_partitions = math.ceil(
        source_bytes * _TASKS_PER_SPLIT / spark._jconf.filesMaxPartitionBytes()
    )
    if num_partitions <= min(default_partitions, spark.sparkContext.defaultParallelism):
        return None
    return min(num_partitions, max(default_partitions, _MAX_TASKS))


def _repartition_and_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    num_partitions: int | None,
) -> DataFrame:
    if num_partitions:
        left = left.repartition(num_partitions, *keys)
        right = right.repartition(num_partitions, *keys)
    return left.join(right, keys, how)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    skew_of: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one or a few rows per join key.

    A dimension within the broadcast threshold is broadcast. Otherwise both sides are shuffled,
    with hot keys salted in the facts and their dimension rows replicated to every salt bucket.

    Hot keys are detected in ``skew_of`` if it is given. Pass the facts' source table when the
    facts are streaming or expensive to compute.

    With ``bounded``, a shuffle join's partition count is based on the on-disk size of both sides,
    as in ``repartition_by_key``. Use it for narrow rows when neither side is already partitioned
    by the join key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if _estimated_plan_bytes(dimension) <= broadcast_limit(facts.sparkSession):
        # No hint needed: Spark auto-broadcasts it, and rechecks per query in case it has grown.
        return facts.join(dimension, key, how)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    num_partitions = (
        _estimate_partition_count(facts.sparkSession, [facts, dimension])
        if bounded
        else None
    )
    hot_keys = find_hot_keys(facts if skew_of is None else skew_of, key)
    if not hot_keys:
        return _repartition_and_join(facts, dimension, [key], how, num_partitions)

    num_buckets = _salt_bucket_count(key, hot_keys)
    salt = F.when(num_buckets > 1, F.pmod(_row_hash(facts), num_buckets)).otherwise(0)
    salted = facts.withColumn("_salt", salt)
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return _repartition_and_join(
        salted, replicated, [key, "_salt"], how, num_partitions
    ).drop("_salt")


def repartition_by_key(
    rows: DataFrame, key: str, skew_of: DataFrame, size_of: Sequence[DataFrame] = ()
) -> DataFrame:
    """Repartition by ``key`` once, so that downstream per-key operations need no further shuffle.

    The partition count scales with the on-disk size of the ``size_of`` tables (``skew_of`` by
    default) to keep per-task memory bounded. Pass the same tables for both sides of a join.

    If ``skew_of`` has hot keys, ``rows`` is returned unchanged, so that each downstream
    aggregation can partially aggregate before its shuffle.
    """
    if find_hot_keys(skew_of, key):
        return rows
    num_partitions = _estimate_partition_count(rows.sparkSession, size_of or [skew_of])
    return (
        rows.repartition(num_partitions, key)
        if num_partitions
        else rows.repartition(key)
    )


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], size_of: Sequence[DataFrame]
) -> DataFrame:
    """Repartition by ``keys`` with small groups, sizing partitions as in ``repartition_by_key``."""
    num_partitions = _estimate_partition_count(rows.sparkSession, size_of)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
