"""Load a full export into the warehouse."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wagerlake.core.concurrency import run_concurrently
from wagerlake.core.literals import create_small_dataframe
from wagerlake.functions.periods import month_of
from wagerlake.quality.volumes import content_totals
from wagerlake.sources.exports import find_export, read_export
from wagerlake.sources.schema import TABLES
from wagerlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_export(
    warehouse: Warehouse,
    export_dir: str,
    tag: str = "",
    on_stored: Callable[[str, int], object] = lambda table, row_count: None,
) -> list[str]:
    """Overwrite each table from its export file and return the names of the tables found.

    A table without a file is skipped with a warning and keeps its existing data. A table whose
    last load is tagged ``tag`` is not reloaded. ``on_stored`` is called with the name of each
    overwritten table and the row count observed during the write.
    """
    spark = warehouse.spark

    def load_table(name: str) -> bool:
        path = find_export(spark, export_dir, name)
        if path is None:
            log.warning("Skipping %s: %s has no file for it", name, export_dir)
            return False
        table = warehouse.table(name)
        if not table.is_at(tag):
            spec = TABLES[name]
            partition_columns = {
                month: month_of(ts) for ts, month in spec.month_partitions.items()
            }
            df = read_export(spark, path, spec).withColumns(partition_columns)
            df = df.hint("rebalance", *partition_columns) if partition_columns else df
            # Observe after the shuffle so task retries do not double-count rows.
            observation = Observation()
            df = df.observe(observation, F.count("*").alias("row_count"))
            table.replace(df, tag, partition_by=list(partition_columns))
            on_stored(name, observation.get["row_count"])
        return True

    return [
        name
        for name, found in run_concurrently(spark, load_table, TABLES).items()
        if found
    ]


def load_audit(warehouse: Warehouse, loaded_names: list[str]) -> DataFrame:
    """Return one row per expected table with a ``loaded`` flag and, if loaded, its totals."""
    book = warehouse.sportsbook()
    skipped = create_small_dataframe(
        book.spark,
        [
            (name, False, None, None, None)
            for name in TABLES
            if name not in loaded_names
        ],
        "table_name string, loaded boolean, row_count bigint, null_cells bigint, text_chars bigint",
    )
    if not loaded_names:
        return skipped
    totals = content_totals({name: book.table(name) for name in loaded_names})
    return skipped.unionByName(totals.withColumn("loaded", F.lit(True)))
