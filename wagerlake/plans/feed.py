"""Jobs that load the bet feed and merge it into the current bets table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.core.concurrency import run_concurrently
from wagerlake.core.scratch import cached, materialise
from wagerlake.functions.betting import BET_PRECEDENCE
from wagerlake.functions.money import MONEY_TOTAL_TYPE, to_cents, money_sum
from wagerlake.operators.players import current_bets
from wagerlake.sources.bet_feed import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    accepted_bets,
    parse_feed,
    rejected_lines,
)
from wagerlake.sources.schema import BETS
from wagerlake.sources.warehouse import StoredTable, Warehouse

FEED_BETS = "feed_bets"
FEED_QUARANTINE = "feed_quarantine"
FEED_RECEIPTS = "feed_receipts"

_OUTCOMES = (ACCEPTED, REJECTED, SKIPPED)


def load_feed(warehouse: Warehouse, lines: DataFrame, delivery: str) -> None:
    """Append a delivery's valid bets, its quarantined lines and a summary row for each file.

    Idempotent: reloading the same ``delivery`` writes only the missing outputs, without duplicates.
    """
    with cached(parse_feed(lines)) as parsed:
        file_summaries = parsed.groupBy("file_name").agg(
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in _OUTCOMES
            ),
            money_sum(to_cents("stake")).alias("accepted_stakes"),
        )
        outputs = {
            FEED_BETS: accepted_bets(parsed),
            FEED_QUARANTINE: rejected_lines(parsed),
            FEED_RECEIPTS: file_summaries,
        }
        run_concurrently(
            lines.sparkSession,
            lambda name: warehouse.table(name).append(outputs[name], delivery),
            outputs,
        )


def file_totals(warehouse: Warehouse) -> DataFrame:
    """Return line counts by outcome and accepted stakes per file, across all loaded deliveries."""
    return (
        warehouse.table(FEED_RECEIPTS)
        .read()
        .groupBy("file_name")
        .agg(
            *(F.sum(outcome).alias(outcome) for outcome in _OUTCOMES),
            F.sum("accepted_stakes").cast(MONEY_TOTAL_TYPE).alias("accepted_stakes"),
        )
    )


def current_bets_table(warehouse: Warehouse) -> StoredTable:
    """Return the table with one row per bet, including its ``origin`` and any source feed line."""
    return warehouse.table("current_bets", key=["bet_id"])


def merge_quarantine_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of lines rejected during merges, with one row per ``line_id``."""
    return warehouse.table("current_bets_quarantine", key=["line_id"])


def seed_current_bets(
    warehouse: Warehouse, bets: DataFrame, load_tag: str = ""
) -> None:
    """Overwrite the current bets table from a full export, once per non-empty ``load_tag``."""
    if current_bets_table(warehouse).has_applied(load_tag):
        return
    tie_break_columns = [
        name for name in BETS.columns if name not in ("bet_id", *BET_PRECEDENCE)
    ]
    current_bets_table(warehouse).replace(
        current_bets(bets, tie_break_columns).selectExpr(
            *BETS.columns,
            "CAST(NULL AS TIMESTAMP_NTZ) AS landed_ts",
            "CAST(NULL AS BIGINT) AS line_id",
            "'kept' AS origin",
        ),
        load_tag,
    )


def _latest_line_per_bet(accepted: DataFrame) -> DataFrame:
    line = F.struct(
        "landed_ts", "line_id", *(name for name in BETS.columns if name != "bet_id")
    )
    return (
        accepted.groupBy("bet_id")
        .agg(F.max(line).alias("line"))
        .select("bet_id", "line.*")
    )


def merge_feed(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert the latest valid line for each bet into the current bets table.

    A bet from the full export is marked ``updated``; one seen only in the feed stays
    ``inserted``. Older lines never overwrite newer ones, so deliveries can be replayed or arrive
    out of order. Only changed bets are written.
    """
    table = current_bets_table(warehouse)
    with cached(parse_feed(lines)) as parsed:
        merge_quarantine_table(warehouse).upsert(rejected_lines(parsed))
        updates = materialise(_latest_line_per_bet(accepted_bets(parsed)))
    arrival_order = F.struct("landed_ts", "line_id")
    existing = table.read().select(
        "bet_id", "origin", arrival_order.alias("stored_arrival")
    )
    matched = existing.join(updates, "bet_id", "left_semi")
    table.upsert(
        updates.join(matched, "bet_id", "left")
        .where(F.isnull("origin") | (arrival_order > F.col("stored_arrival")))
        .withColumn("origin", F.expr("IF(origin != 'inserted', 'updated', 'inserted')"))
        .drop("stored_arrival")
    )
