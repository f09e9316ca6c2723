"""Views for SQL users and data marts for dashboards."""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wagerlake.core.concurrency import run_concurrently
from wagerlake.core.joins import union_all
from wagerlake.core.literals import create_small_dataframe
from wagerlake.functions.money import MONEY_TOTAL_TYPE
from wagerlake.operators.acquisition import acquisition_funnel
from wagerlake.operators.engagement import player_activity
from wagerlake.operators.revenue import daily_ggr, settled_bets
from wagerlake.operators.segments import live_rfm_scores, rfm_scores
from wagerlake.sources.schema import TABLES
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse


class View(NamedTuple):
    build: Callable[[Sportsbook], DataFrame]
    control_column: str
    build_once: Callable[[Sportsbook], DataFrame] | None = None
    """A faster equivalent of ``build`` for snapshots that need not reflect later table changes."""


VIEWS = {
    "v_settled_bets": View(settled_bets, "ggr_contribution"),
    "v_daily_ggr": View(daily_ggr, "ggr"),
    "v_player_activity": View(player_activity, "total_staked"),
    "v_rfm": View(live_rfm_scores, "monetary", build_once=rfm_scores),
    "v_acquisition_funnel": View(acquisition_funnel, "first_depositors"),
}

# Maps each mart to the view it materialises.
MARTS = {
    "mart_daily_ggr": "v_daily_ggr",
    "mart_player_rfm": "v_rfm",
    "mart_acquisition_funnel": "v_acquisition_funnel",
}


def publish_views(book: Sportsbook) -> dict[str, DataFrame]:
    """Create or replace the five temporary views for ``spark.sql`` and return them.

    The views are not materialised, so on ``LiveTables`` they reflect every append.
    """
    views = {name: view.build(book) for name, view in VIEWS.items()}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def mart_rows(book: Sportsbook, mart: str) -> DataFrame:
    """Return the current rows of a mart's source view."""
    view = VIEWS[MARTS[mart]]
    return (view.build_once or view.build)(book)


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL on a warehouse's source tables, marts and views.

    Only the relations referenced in the statement are registered.
    """
    book = warehouse.sportsbook()
    for name in set(re.findall(r"\w+", statement.lower())):
        if name in VIEWS:
            VIEWS[name].build(book).createOrReplaceTempView(name)
        elif name in (*TABLES, *MARTS) and warehouse.table(name).exists():
            warehouse.table(name).read().createOrReplaceTempView(name)
    return warehouse.spark.sql(statement)


def _control_columns(name: str) -> tuple[Column, Column]:
    total = F.zeroifnull(F.sum(VIEWS[MARTS.get(name, name)].control_column))
    return F.count("*").alias("row_count"), total.cast(MONEY_TOTAL_TYPE).alias(
        "control_total"
    )


def control_totals(relations: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and control column sum for each given view or mart."""
    return union_all(
        df.agg(F.lit(name).alias("relation_name"), *_control_columns(name))
        for name, df in relations.items()
    )


def compare_rfm_view_to_mart(warehouse: Warehouse) -> DataFrame:
    """Join each player in the published ``v_rfm`` to their mart frequency, and add overall GGR.

    This shows how stale the marts are relative to the views.
    """
    spark = warehouse.spark
    mart_df = warehouse.table("mart_player_rfm").read()
    mart_df = mart_df.selectExpr(
        "user_id AS stored_user", "frequency AS mart_frequency"
    )
    _, total = _control_columns("v_daily_ggr")
    total_ggr = spark.table("v_daily_ggr").agg(total).scalar().alias("total_ggr")
    players = spark.table("v_rfm").join(
        mart_df, F.expr("user_id <=> stored_user"), "left"
    )
    score_columns = "r_score", "f_score", "m_score"
    return players.select(
        "user_id", "frequency", *score_columns, "mart_frequency", total_ggr
    )


def store_marts(
    book: Sportsbook, warehouse: Warehouse, marts: Iterable[str] = tuple(MARTS)
) -> dict[str, DataFrame]:
    """Overwrite the given marts (all three by default) and return their stored contents."""
    return run_concurrently(
        book.spark, lambda mart: warehouse.store(mart, mart_rows(book, mart)), marts
    )


def refresh_marts(book: Sportsbook, warehouse: Warehouse) -> DataFrame:
    """Publish the views, overwrite the marts, and return the ``control_totals`` of all eight.

    Totals for a mart's source view are observed during the write to avoid recomputing it. The
    mart's totals are read back from storage, so the two match only if the write was complete.
    """
    views = publish_views(book)

    def refresh_mart(mart: str) -> DataFrame:
        view, observation = MARTS[mart], Observation()
        df = mart_rows(book, mart).observe(observation, *_control_columns(view))
        mart_totals = control_totals({mart: warehouse.store(mart, df)})
        view_totals = (
            view,
            observation.get["row_count"],
            observation.get["control_total"],
        )
        return mart_totals.union(
            create_small_dataframe(
                book.spark, [view_totals], mart_totals.schema.toDDL()
            )
        )

    totals_by_mart = run_concurrently(book.spark, refresh_mart, MARTS)
    views_without_mart = {
        name: df for name, df in views.items() if name not in MARTS.values()
    }
    return union_all([control_totals(views_without_mart), *totals_by_mart.values()])
