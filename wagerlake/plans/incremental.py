"""Update daily revenue incrementally from successive bet deliveries, without a full reload."""

import logging

from pyspark.sql import functions as F

from wagerlake.functions.money import MONEY_TOTAL_TYPE
from wagerlake.operators.revenue import daily_ggr
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import StoredTable, Warehouse

log = logging.getLogger(__name__)


def revenue_mart(warehouse: Warehouse) -> StoredTable:
    """Return the mart of revenue per settlement day and currency, with each row's last delivery."""
    return warehouse.table(
        "mart_daily_ggr_incremental", key=["settlement_date", "currency"]
    )


def apply_delivery(
    warehouse: Warehouse, delivery: Sportsbook, delivery_id: int
) -> bool:
    """Add the settled bets in ``delivery`` to the mart; return False if it was already applied.

    The changed days and the delivery ID are committed atomically, so each delivery is applied
    exactly once despite interruptions or redelivery. Other days are not rewritten.
    """
    mart = revenue_mart(warehouse)
    tag = f"delivery-{delivery_id}"
    if mart.has_applied(tag):
        log.info("Delivery %d was applied before", delivery_id)
        return False
    daily_totals = (
        daily_ggr(delivery)
        .where("settlement_date IS NOT NULL")
        .withColumns({"last_delivery": F.lit(delivery_id), "is_new": F.lit(True)})
    )
    if mart.exists():
        daily_totals = daily_totals.unionByName(mart.read(), allowMissingColumns=True)
    merged = daily_totals.groupBy(*mart.key).agg(
        F.sum("settled_bets").alias("settled_bets"),
        F.sum("total_stakes").cast(MONEY_TOTAL_TYPE).alias("total_stakes"),
        F.sum("ggr").cast(MONEY_TOTAL_TYPE).alias("ggr"),
        F.max("last_delivery").alias("last_delivery"),
        F.bool_or("is_new").alias("has_changed"),
    )
    mart.upsert(merged.where("has_changed").drop("has_changed"), tag)
    return True
