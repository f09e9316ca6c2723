"""Readers for full exports of the source database.

An export is a directory with one ``<table>.csv`` or ``<table>.parquet`` per table, each of which is
a file or a directory of files.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.core import files
from wagerlake.sources.csv_files import read_csv
from wagerlake.sources.schema import ID, MONEY, PRICE, TABLES, TEXT, TIME, TableSpec

# Two tables have shorter names in the source database; exports may use either name.
_SOURCE_NAMES = {"sport_events": "events", "wallet_transactions": "transactions"}

# String formats that cast losslessly to each type. An unchecked cast would round amounts, drop
# time zones and parse a bare year as a date.
_LOSSLESS_CAST_PATTERNS = {
    ID: r"[+-]?\d+",
    MONEY: r"[+-]?\d*(\.\d{0,2}0*)?",
    PRICE: r"[+-]?\d*(\.\d{0,3}0*)?",
    TIME: r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?)?",
}


def find_export(spark: SparkSession, export_dir: str, table: str) -> str | None:
    """Return the path of a table's export, or ``None`` if it is missing."""
    names = [table, _SOURCE_NAMES[table]] if table in _SOURCE_NAMES else [table]
    paths = (
        f"{export_dir}/{name}.{ext}" for name in names for ext in ("csv", "parquet")
    )
    return next((path for path in paths if files.exists(spark, path)), None)


def export_fingerprint(spark: SparkSession, export_dir: str) -> str:
    """Return a short hash that changes whenever an export file is added, removed or rewritten."""
    paths = filter(None, (find_export(spark, export_dir, table) for table in TABLES))
    listing = [files.list_files(spark, path) for path in paths]
    return hashlib.sha256(repr(listing).encode()).hexdigest()[:16]


def read_export(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read an exported table with its declared schema.

    Columns are matched by name. Missing columns and empty CSV fields become null, and a value
    that cannot be cast losslessly fails the read. Date-only values are parsed as midnight.
    """
    if path.endswith(".parquet"):
        return spark.read.schema(spec.ddl).parquet(path).select(*spec.columns)
    raw_df = read_csv(spark, path)
    source_columns = {name.lower() for name in raw_df.columns}

    def cast_column(name: str, data_type: str) -> Column:
        if name not in source_columns:
            return F.expr(f"CAST(NULL AS {data_type})")
        text = F.nullif(name, F.lit(""))
        if data_type == TEXT:
            return text
        value = F.when(
            text.rlike(rf"\A *{_LOSSLESS_CAST_PATTERNS[data_type]} *\z"),
            text.try_cast(data_type),
        )
        error_message = F.concat(F.lit(f"{spec.name}.{name} is no {data_type}: "), text)
        return F.when(text.isNotNull(), F.coalesce(value, F.raise_error(error_message)))

    return raw_df.select(
        *(cast_column(name, dtype).alias(name) for name, dtype in spec.columns.items())
    )
