"""Incremental aggregation for streams that join to a large static table.

A stream-static join would scan and shuffle the whole static table in every batch. Instead, each
batch is pre-aggregated by ID, which also removes hot-key skew, and joined only to the IDs it has.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.core.scratch import cached
from wagerlake.sources.warehouse import StoredTable
from wagerlake.streaming.runner import LiveTable, Runner
from wagerlake.streaming.touched import Transform, build_id_range_filter

# Maps each column to an aggregate function that can merge its own partial results, e.g. sum or max.
Measures = Mapping[str, Callable[[str], Column]]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def aggregate_measures(rows: DataFrame, measures: Measures) -> DataFrame:
    """Aggregate ``measures``, grouping by all other columns."""
    groups = rows.groupBy(*(name for name in rows.columns if name not in measures))
    return groups.agg(*(agg_fn(name).alias(name) for name, agg_fn in measures.items()))


def upsert_totals(
    table: StoredTable,
    rows: DataFrame,
    measures: Measures,
    tag: str,
    narrow: Transform = _identity,
) -> None:
    """Upsert the totals affected by ``rows``. ``narrow`` may filter out unaffected stored rows."""
    stored = [table.read(rows.schema, narrow)] if table.exists() else []
    combined = union_all([rows.withColumn("is_new", F.lit(True)), *stored])
    totals = aggregate_measures(combined, {**measures, "is_new": F.bool_or})
    table.upsert(totals.where("is_new").drop("is_new"), tag)


def has_parent() -> Column:
    """Return a predicate for rows of ``track_joined_totals`` that matched a parent."""
    return F.col("waiting_since") == ""


def track_joined_totals(
    runner: Runner,
    name: str,
    rows: DataFrame,
    parents: DataFrame,
    on: str,
    key: Sequence[str],
    measures: Measures,
    after_join: Transform = _identity,
    parents_are_distinct: bool = False,
) -> LiveTable:
    """Join streaming ``rows`` to their static ``parents`` and maintain totals per ``key``.

    A row whose parent is not loaded yet is stored as pending in the same table, under its batch
    tag, and is counted when the job next starts with that parent available. Each batch and each
    such retry is one atomic write, so an interruption cannot lose or double-count a row.

    Duplicate parents count once. Each batch deduplicates them unless ``parents_are_distinct``.
    """
    table = runner.warehouse.table(
        name, [*key, "waiting_since"], order=["waiting_since", *key]
    )

    def filter_matched(df: DataFrame) -> DataFrame:
        return df.where(has_parent())

    def join_parents(facts: DataFrame, tag: str) -> DataFrame:
        pruned_parents = parents.transform(build_id_range_filter(facts, on))
        distinct_parents = (
            pruned_parents if parents_are_distinct else pruned_parents.distinct()
        )
        joined = facts.join(
            distinct_parents.withColumn("waiting_since", F.lit("")), on, "left"
        )
        tagged = joined.fillna(tag, "waiting_since")
        return tagged.withColumn(on, F.when(~has_parent(), F.col(on)))

    def process_batch(batch: DataFrame, tag: str) -> None:
        with cached(aggregate_measures(batch, measures)) as facts:
            upsert_totals(
                table,
                after_join(join_parents(facts, tag)),
                measures,
                tag,
                narrow=filter_matched,
            )

    if table.exists():
        stored = table.read()
        retried = join_parents(
            stored.where(~has_parent()).select(*rows.columns), "start"
        )
        if not filter_matched(retried).isEmpty():
            table.replace(
                aggregate_measures(
                    union_all([after_join(retried), filter_matched(stored)]), measures
                )
            )

    query = runner.for_each_batch(name, rows.where(F.isnotnull(on)), process_batch)
    return LiveTable(
        query, lambda: table.read(narrow=filter_matched).select(*key, *measures)
    )
