"""Builders for small test tables. Columns omitted from a row are filled with default values."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wagerlake import Sportsbook
from wagerlake.sources.schema import (
    BET_FEED,
    ID,
    MONEY,
    PRICE,
    TABLES,
    TEXT,
    TIME,
    TableSpec,
)

Rows = Iterable[Mapping[str, object]]

_ARROW_TYPES = {
    ID: pa.int64(),
    TEXT: pa.string(),
    MONEY: pa.decimal128(12, 2),
    PRICE: pa.decimal128(8, 3),
    TIME: pa.timestamp("us"),
}
_DEFAULTS_BY_TYPE = {ID: 1, MONEY: 10, PRICE: 2, TIME: "2024-01-01 12:00"}
_DEFAULTS_BY_NAME = {"currency": "EUR", "country_code": "IE", "market_type": "WINNER"}


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names (e.g. ``"bet_id stake"``) and tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _default_value(spec: TableSpec, column: str, row_number: int) -> object:
    if column == spec.primary_key:
        return row_number
    if column in spec.optional:
        return None
    if column in spec.allowed:
        return spec.allowed[column][0]
    fallback = _DEFAULTS_BY_TYPE.get(spec.columns[column], f"{column} {row_number}")
    return _DEFAULTS_BY_NAME.get(column, fallback)


def _coerce_value(value: object, data_type: str) -> object:
    if value is not None and data_type in (MONEY, PRICE):
        return Decimal(str(value))
    return (
        datetime.fromisoformat(value)
        if data_type == TIME and isinstance(value, str)
        else value
    )


def make_arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    rows = list(rows)
    assert all(
        row.keys() <= spec.columns.keys() for row in rows
    ), f"unknown column in {spec.name}"

    def build_column(column: str, data_type: str) -> pa.Array:
        raw_values = (
            row.get(column, _default_value(spec, column, n))
            for n, row in enumerate(rows, start=1)
        )
        return pa.array(
            [_coerce_value(value, data_type) for value in raw_values],
            _ARROW_TYPES[data_type],
        )

    return pa.table(
        {
            column: build_column(column, data_type)
            for column, data_type in spec.columns.items()
        }
    )


def make_dataframe(spark: SparkSession, spec: TableSpec, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def make_sportsbook(spark: SparkSession, **tables: Rows) -> Sportsbook:
    """Build a Sportsbook from the given rows. Unspecified tables are empty."""
    return Sportsbook(
        spark, lambda name: make_dataframe(spark, TABLES[name], tables.get(name, []))
    )


def write_tables(output_dir: Path, **tables: Rows) -> str:
    """Write all tables as Parquet and return the directory path. Unspecified tables are empty."""
    for spec in (*TABLES.values(), BET_FEED):
        arrow_table = make_arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(arrow_table, output_dir / f"{spec.name}.parquet")
    return str(output_dir)
