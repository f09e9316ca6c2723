"""Test helpers for loading sample tables and comparing actual with expected results."""

import io
import math
import os
import uuid
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from functools import cache

import duckdb
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from wagerlake import build_session
from wagerlake.sources.schema import BET_FEED, TABLES


def local_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
        "spark.sql.ui.explainMode": "simple",
    }
    spark = build_session("wagerlake-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in (*TABLES, BET_FEED.name):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns and rows DuckDB returns for ``sql`` on the same tables."""
    expected = database(data_dir).sql(sql)
    assert (
        df.columns == expected.columns
    ), f"got {df.columns}, expected {expected.columns}"
    assert_rows_equal(df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def total_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the session's cumulative shuffle write size in bytes."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[JavaObject]:
    """Run ``action`` and return the stage metrics for the Spark jobs it triggers."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
    ]


def load_competition_legs(data_dir: str) -> list[tuple]:
    """Return (user_id, competition_id, placed_ts) for every bet leg that has all three."""
    legs = database(data_dir).sql("""SELECT user_id, competition_id, placed_ts
           FROM bets JOIN bet_selections USING (bet_id) JOIN selections USING (selection_id)
           JOIN markets USING (market_id) JOIN sport_events USING (event_id)
           JOIN competitions USING (competition_id)
           WHERE user_id IS NOT NULL""")
    return legs.fetchall()
