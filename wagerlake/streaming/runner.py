"""Read a landing directory as a stream and write streams to stored tables."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wagerlake.sources.schema import TableSpec
from wagerlake.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, str], None]


def read_landing(
    spark: SparkSession, path: str, spec: TableSpec, max_batch_bytes: int = 16 << 30
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(spec.ddl).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, and Spark allows no
    aggregation before it. Each Arrow batch is therefore deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a ``read`` function that returns its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]


@dataclass(frozen=True)
class Runner:
    """Runs streaming jobs on a trigger, storing their tables and checkpoints in a warehouse.

    Without an ``interval``, such as ``"1 minute"``, a job processes the available data and stops.
    A job's checkpoint is stored in the directory of the table it is named after, since the table's
    batch tags are only valid with that checkpoint. To rerun from scratch, use a new warehouse.
    """

    warehouse: Warehouse
    interval: str | None = None

    def upsert(self, name: str, aggregate: DataFrame, key: Sequence[str]) -> LiveTable:
        """After each batch, upsert the changed rows of a streaming aggregate into a table."""
        table = self.warehouse.table(name, key)

        def upsert_batch(batch: DataFrame, tag: str) -> None:
            if table.has_applied(tag):
                # A replayed batch still has to run, or Spark does not advance its state.
                batch.write.format("noop").mode("append").save()
            else:
                table.upsert(batch, tag)

        return LiveTable(
            self._start(name, aggregate, "update", upsert_batch), table.read
        )

    def for_each_batch(
        self, name: str, df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` with each batch of new rows and a tag that identifies the batch."""
        return self._start(name, df, "append", handler)

    def _start(
        self, name: str, df: DataFrame, mode: str, handler: BatchHandler
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(mode)
            .option(
                "checkpointLocation", f"{self.warehouse.table(name).path}/_checkpoint"
            )
            .foreachBatch(lambda batch, batch_id: handler(batch, f"batch-{batch_id}"))
            .trigger(**trigger)
            .start()
        )
