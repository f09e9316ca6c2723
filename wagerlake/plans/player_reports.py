"""Export the full player LTV and RFM reports as CSV, with the top-ranked players first."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.core.concurrency import run_concurrently
from wagerlake.core.joins import union_all
from wagerlake.core.ranking import with_position
from wagerlake.functions.money import MONEY_TOTAL_TYPE
from wagerlake.operators.revenue import player_ltv
from wagerlake.operators.segments import rfm_segments
from wagerlake.sources.csv_files import record_reader, write_csv
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse

SORT_COLUMNS = {"player_ltv": "lifetime_ggr", "rfm_segments": "rfm_total"}


def sort_report(report_name: str, df: DataFrame) -> DataFrame:
    """Sort a player report for export and display; return any other report unchanged."""
    if report_name not in SORT_COLUMNS:
        return df
    return df.orderBy(
        F.desc_nulls_last(SORT_COLUMNS[report_name]), F.asc_nulls_last("user_id")
    )


def _audit_export_order(report_name: str, records: DataFrame) -> DataFrame:
    indexed_records = records.select(
        F.col("user_id").cast("bigint"),
        F.col(SORT_COLUMNS[report_name]).cast(MONEY_TOTAL_TYPE).alias("sort_value"),
        "_metadata.file_name",
        F.monotonically_increasing_id().alias("record"),
    )
    return with_position(indexed_records, ["file_name", "record"]).select(
        F.lit(report_name).alias("report"),
        F.expr("position + 1 AS position"),
        "user_id",
        "sort_value",
    )


def export_player_reports(
    book: Sportsbook, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Overwrite each ``exports/<report>`` directory, then read back each record's position."""
    reports = {
        "player_ltv": player_ltv(book, as_of.date()),
        "rfm_segments": rfm_segments(book, as_of),
    }

    def export_report(report_name: str) -> DataFrame:
        write_report = partial(
            write_csv, sort_report(report_name, reports[report_name])
        )
        output_dir = warehouse.table(f"exports/{report_name}").replace_files(
            write_report
        )
        return _audit_export_order(
            report_name, record_reader(book.spark).csv(output_dir)
        )

    return union_all(run_concurrently(book.spark, export_report, reports).values())
