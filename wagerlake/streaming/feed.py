"""Streaming ingestion of bet feed files."""

from functools import partial

from pyspark.sql import DataFrame

from wagerlake.plans.feed import FEED_BETS, file_totals, load_feed
from wagerlake.streaming.runner import LiveTable, Runner


def ingest_feed(runner: Runner, lines: DataFrame) -> LiveTable:
    """Append well-formed bets and quarantine the rest. The result holds line counts per file."""
    query = runner.for_each_batch(
        FEED_BETS, lines, partial(load_feed, runner.warehouse)
    )
    return LiveTable(query, partial(file_totals, runner.warehouse))
