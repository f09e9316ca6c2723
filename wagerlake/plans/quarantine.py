"""Repair a load that failed the quality gate by quarantining invalid bets."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.quality.gate import with_failed_checks
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse


class CheckedBets(NamedTuple):
    clean: DataFrame
    quarantined: DataFrame


def quarantine_bets(
    book: Sportsbook, warehouse: Warehouse, as_of: datetime
) -> CheckedBets:
    """Write every input bet as either clean or quarantined, and return both sets.

    The ``verdict=clean`` and ``verdict=quarantined`` partitions of ``checked_bets`` are written
    in one pass so that they always belong to the same load.
    """
    checked_bets = with_failed_checks(book, as_of).withColumn(
        "verdict", F.expr("IF(failed_checks = '', 'clean', 'quarantined')")
    )
    table = warehouse.table("checked_bets")
    table.replace(checked_bets, partition_by=["verdict"])
    stored_bets = table.read(checked_bets.schema)
    return CheckedBets(
        clean=stored_bets.where("verdict = 'clean'").drop("verdict", "failed_checks"),
        quarantined=stored_bets.where("verdict = 'quarantined'").drop("verdict"),
    )
