"""Source tables that are appended in place, so their views stay current without being recreated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wagerlake.core import files
from wagerlake.sources.schema import TABLES
from wagerlake.sources.sportsbook import Sportsbook, read_table


@dataclass(frozen=True)
class LiveTables:
    """One Parquet directory per table, each registered as the temp view ``live_<table>``.

    Unlike warehouse tables, these are not read from a snapshot taken when opened: every query on
    them, or on anything derived from ``sportsbook()``, sees all rows appended so far. The
    trade-off is that appends are neither atomic nor idempotent.
    """

    spark: SparkSession

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "LiveTables":
        """Register the tables in ``data_dir``, creating missing ones as empty tables."""
        for name, spec in TABLES.items():
            filesystem, table_path = files.resolve_hadoop_path(
                spark, f"{data_dir}/{name}.parquet"
            )
            filesystem.mkdirs(table_path)
            read_table(spark, data_dir, spec).createOrReplaceTempView(f"live_{name}")
        return cls(spark)

    def sportsbook(self) -> Sportsbook:
        """Return a ``Sportsbook`` backed by the live tables, for use in operators and views."""
        return Sportsbook(self.spark, lambda name: self.spark.table(f"live_{name}"))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        df.select(*TABLES[name].columns).write.insertInto(f"live_{name}")

    def refresh(self) -> None:
        """Refresh cached file listings to pick up files added by other applications."""
        for name in TABLES:
            self.spark.catalog.refreshTable(f"live_{name}")
