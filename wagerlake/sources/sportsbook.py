"""Access to the source tables that every operator reads."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wagerlake.functions.periods import Period
from wagerlake.sources.schema import BETS, TABLES, TableSpec


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(spec.ddl).parquet(f"{data_dir}/{spec.name}.parquet")


class Sportsbook:
    """The eleven sportsbook tables, exposed as lazily loaded attributes."""

    users: DataFrame
    sports: DataFrame
    competitions: DataFrame
    sport_events: DataFrame
    markets: DataFrame
    selections: DataFrame
    bets: DataFrame
    bet_selections: DataFrame
    wallet_transactions: DataFrame
    experiments: DataFrame
    experiment_assignments: DataFrame

    def __init__(self, spark: SparkSession, table_loader: Callable[[str], DataFrame]):
        """``table_loader`` maps a table name to a DataFrame; pass ``spark.table`` for a catalog."""
        self.spark = spark
        self._open = cache(table_loader)
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Sportsbook":
        """Create a ``Sportsbook`` from a directory with one ``<table>.parquet`` per table."""
        return cls(spark, lambda name: read_table(spark, data_dir, TABLES[name]))

    def replacing(self, **tables: DataFrame) -> "Sportsbook":
        """Return a copy with the named tables replaced by the given DataFrames."""
        if unknown_tables := tables.keys() - TABLES.keys():
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
        return Sportsbook(
            self.spark,
            lambda name: tables[name] if name in tables else self._open(name),
        )

    def table(self, name: str) -> DataFrame:
        """Return a table by name, dropping any month partition columns."""
        if name not in self._tables:
            df = self._open(name)
            partition_columns = set(
                TABLES[name].month_partitions.values()
            ).intersection(df.columns)
            # Reuse the same DataFrame instance to preserve its cached join key statistics.
            self._tables[name] = (
                df.drop(*partition_columns) if partition_columns else df
            )
        return self._tables[name]

    def placed_in(self, period: Period) -> DataFrame:
        """Return bets placed in a period, pruning month partitions if the table has them."""
        return self._bets_in(period, "placed_ts")

    def settled_in(self, period: Period) -> DataFrame:
        """Like ``placed_in``, but filter on settlement time, regardless of bet status."""
        return self._bets_in(period, "settled_ts")

    def _bets_in(self, period: Period, timestamp_column: str) -> DataFrame:
        bets_df = self._open(BETS.name)
        partition_column = BETS.month_partitions[timestamp_column]
        if partition_column in bets_df.columns:
            bets_df = bets_df.where(
                period.from_start_of_month().covers(partition_column)
            )
        return bets_df.where(period.covers(timestamp_column)).drop(
            *BETS.month_partitions.values()
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self.table(name)
