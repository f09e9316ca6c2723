"""Daily job: load the export, run quality checks, publish views, overwrite marts, write reports."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wagerlake.core.concurrency import run_concurrently
from wagerlake.operators.kpis import scorecard
from wagerlake.plans.load import load_export
from wagerlake.plans.marts import MARTS, mart_rows, publish_views
from wagerlake.quality.gate import quality_report, review_quality_report
from wagerlake.quality.volumes import row_counts
from wagerlake.sources.exports import export_fingerprint
from wagerlake.sources.warehouse import StoredTable, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyResult:
    """The reports a daily run wrote to the output directory."""

    quality_report: DataFrame
    row_counts: DataFrame
    scorecard: DataFrame


def _reusable_report_tag(
    report: StoredTable, run_tag: str, checked_at: datetime | None
) -> str:
    """Return the tag under which a quality report can be reused, or "" to force a recheck."""
    if checked_at:
        return f"{run_tag}_{checked_at:%Y%m%d%H%M%S}"
    # Settlements that were future-dated on the last attempt may now be in the past.
    future_check_failed = "check_name = 'no_future_settled_dates' AND NOT passed"
    return (
        ""
        if report.is_at(run_tag)
        and not report.read().where(future_check_failed).isEmpty()
        else run_tag
    )


def run_daily(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    run_date: date,
    checked_at: datetime | None = None,
    enforce_quality: bool = True,
    on_step: Callable[[str], None] = lambda step: None,
) -> DailyResult:
    """Run the daily job on a full export.

    A failed check raises ``QualityGateError`` before any view or mart changes, unless
    ``enforce_quality`` is false. Settlements after ``checked_at``, which defaults to the current
    UTC time, are treated as future-dated.

    Every output is tagged with the run date and the export's fingerprint, so restarting an
    interrupted run skips completed steps, while a corrected export triggers a full rerun.
    ``on_step`` is called with each step's name just before it executes; the three marts are
    separate steps and run concurrently.
    """
    warehouse = Warehouse(spark, output_dir)
    book = warehouse.sportsbook()
    run_tag = f"{run_date.isoformat()}_{export_fingerprint(spark, export_dir)}"
    quality_tag = _reusable_report_tag(
        warehouse.table("quality_report"), run_tag, checked_at
    )
    checked_at = checked_at or datetime.now(UTC).replace(tzinfo=None)

    def begin_step(step: str, table: str, tag: str = run_tag) -> None:
        if warehouse.table(table).is_at(tag):
            log.info("Step %s is already done", step)
        else:
            log.info("Starting step %s", step)
            on_step(step)

    begin_step("load", "table_row_counts")
    rows_written: dict[str, int] = {}
    loaded_names = load_export(
        warehouse, export_dir, run_tag, on_stored=rows_written.setdefault
    )
    tables = {name: book.table(name) for name in loaded_names}
    if not tables:
        raise FileNotFoundError(f"{export_dir} holds no exported table")
    table_counts = warehouse.store(
        "table_row_counts", row_counts(tables, known=rows_written), run_tag
    )

    begin_step("quality", "quality_report", quality_tag)
    report = warehouse.store(
        "quality_report", quality_report(book, checked_at), quality_tag
    )
    review_quality_report(report, enforce_quality)

    on_step("views")
    publish_views(book)

    def store_mart(mart: str) -> DataFrame:
        begin_step(mart, mart)
        if warehouse.table(mart).is_at(run_tag):
            return warehouse.table(mart).read()
        return warehouse.store(mart, mart_rows(book, mart), run_tag)

    marts = run_concurrently(spark, store_mart, MARTS)
    counts = table_counts.union(
        warehouse.store("mart_row_counts", row_counts(marts), run_tag)
    )
    for table_name, row_count in counts.collect():
        log.info("%s holds %d rows", table_name, row_count)

    begin_step("scorecard", "scorecard")
    return DailyResult(
        report, counts, warehouse.store("scorecard", scorecard(book, run_date), run_tag)
    )
