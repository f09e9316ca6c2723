"""Row counts and control totals for checking load completeness."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.core.literals import create_small_dataframe


def row_counts(
    tables: Mapping[str, DataFrame], known: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the ``row_count`` of each table. Tables with a count in ``known`` are not scanned."""
    known = known or {}
    count_dfs = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
        if name not in known
    ]
    if known_counts := [(name, known[name]) for name in tables if name in known]:
        spark = next(iter(tables.values())).sparkSession
        count_dfs.append(
            create_small_dataframe(
                spark, known_counts, "table_name string, row_count bigint"
            )
        )
    return union_all(count_dfs)


def content_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and total string length of each table.

    A load that drops values, trims text or splits rows changes at least one of these totals.
    """

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        null_count_exprs = [f"count_if(`{column}` IS NULL)" for column in df.columns]
        length_exprs = [
            f"zeroifnull(sum(length(`{column}`)))"
            for column, data_type in df.dtypes
            if data_type == "string"
        ]
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.expr(" + ".join(null_count_exprs)).alias("null_cells"),
            F.expr(" + ".join(length_exprs) or "0L").alias("text_chars"),
        )

    return union_all(compute_totals(name, df) for name, df in tables.items())
