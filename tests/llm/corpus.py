"""Synthetic text generators and sample corpus helpers for the text operator tests."""

import random
from collections.abc import Sequence
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, sample_dir
from wagerlake.core.literals import create_small_dataframe
from wagerlake.llm.queries import sql_definition

TABLES = ("documents", "labels", "benchmark", "pages", "conversations")

# Names of temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "address",
    "size",
    "number",
    "found",
    "fields",
    "_salt",
    "a.b",
)


def words(seed: int, count: int) -> list[str]:
    """Generate pronounceable random words. Different seeds rarely produce a shared 4-gram."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioé"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    return " ".join(words(seed, count))


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def make_labels(spark: SparkSession, labels: Sequence[int | None]) -> DataFrame:
    return table(spark, list(enumerate(labels)), "doc_id bigint, label int")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal and given output columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def assert_preserves_conflicting_columns(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


@cache
def sample_corpus() -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample_dir()}/{name}.parquet'"
        )
    return connection


def query_sample_corpus(sql: str) -> list[tuple]:
    return sample_corpus().sql(sql).fetchall()


def assert_matches_reference_sql(spark: SparkSession, query) -> None:
    result_df = query(spark, sample_dir())
    expected = sample_corpus().sql(sql_definition(query.__name__))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
