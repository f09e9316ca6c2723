"""Parquet tables with atomic writes that tolerate a job being interrupted mid-write.

Each write goes to its own directory and is committed only once Spark adds the ``_SUCCESS`` marker.
Readers therefore never see a partial write, and no data is ever overwritten or deleted. A table
supports only one writer at a time.

Before writing, the writer records the active directories in ``_head`` and its own directory under
``_tags``, so the cost of opening a table does not depend on the length of its history. If ``_head``
is missing or truncated, a directory listing is used instead.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagerlake.core import files
from wagerlake.core.scratch import create_scratch_dir
from wagerlake.sources.schema import TABLES
from wagerlake.sources.sportsbook import Sportsbook

# Number of appends or upserts compacted into one directory at each tier. Tiered compaction keeps
# both the directories to read and the rewrites per row logarithmic in the number of writes.
COMPACTION_INTERVAL = 16

_TAG_PATTERN = re.compile(r"[A-Za-z0-9_-]*")
_HEADER_TERMINATOR = " ;"


class _Write(NamedTuple):
    path: str
    number: int
    mode: str
    tag: str
    since: int
    """Sequence number of the earliest write that this one covers."""

    @classmethod
    def at(cls, path: str) -> "_Write":
        version_range, mode, tag, _attempt = _basename(path).split(".")
        number, _, since = version_range.partition("-")
        return cls(
            path,
            int(number),
            mode,
            tag,
            0 if mode == "replace" else int(since or number),
        )

    @property
    def span(self) -> int:
        return self.number - self.since + 1


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _get_recent_writes(active: Sequence[_Write]) -> list[_Write]:
    """Return the trailing appends or upserts whose span is less than twice the latest write's."""
    span_limit = 2 * active[-1].span
    same_tier = takewhile(
        lambda write: write.mode != "replace" and write.span < span_limit,
        reversed(active),
    )
    return list(same_tier)[::-1]


@dataclass(frozen=True)
class StoredTable:
    """A table that supports atomic replace, append and upsert.

    A write can carry a ``tag`` that identifies its input, such as a delivery or a micro-batch,
    which makes it idempotent. A table with a ``key`` accepts upserts, and a key containing a null
    may be written only once. A table without a key accepts appends. Compacted directories are
    sorted by ``order`` to enable data skipping on those columns.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._live_writes())

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every write."""
        return max((write.number for write in self._live_writes()), default=0)

    def is_at(self, tag: str) -> bool:
        """Return whether the latest write is tagged with ``tag``."""
        return bool(tag) and any(write.tag == tag for write in self._live_writes()[-1:])

    def has_applied(self, tag: str) -> bool:
        """Return whether any committed write is tagged with ``tag``."""
        if not tag:
            return False
        if not self._head():
            return any(write.tag == tag for write in self._writes())
        return self._is_noted(tag)

    def read(
        self,
        schema: StructType | str | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the current snapshot. Pass ``schema`` to skip schema inference.

        ``narrow`` filters out unwanted keys before row versions are resolved.
        """
        active = self._live_writes()
        if not active:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        upserts = [write for write in active if write.mode == "upsert"]
        base = reader.parquet(
            *[write.path for write in active if write.mode != "upsert"]
        )
        if not upserts:
            return narrow(base)
        changed = narrow(self._versions(upserts, base.schema))
        changed = self._latest(changed) if len(upserts) > 1 else changed.drop("_folder")
        unchanged = narrow(base).join(changed, self._required_key(), "left_anti")
        return unchanged.unionByName(changed).select(*base.columns)

    def replace(
        self, rows: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with ``rows``."""
        if not self.is_at(tag):
            self._write(rows, "replace", tag, partition_by)

    def replace_files(self, write_fn: Callable[[str], None]) -> str:
        """Replace the contents by having ``write_fn`` run a Spark write to a new path; return it."""
        output_dir = self._announce("replace", "")
        write_fn(output_dir)
        return output_dir

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append ``rows`` to the table."""
        if self.key:
            raise ValueError(f"{self.path} has a key; upsert into it instead")
        if not self.has_applied(tag):
            self._write(rows, "append", tag)
            self._merge_recent()

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Upsert ``rows``, replacing all existing rows with a matching key."""
        self._required_key()
        if not self.has_applied(tag):
            self._write(rows, "upsert" if self.exists() else "replace", tag)
            self._merge_recent()

    def compact(self) -> None:
        """Rewrite the current snapshot into one directory that supersedes all earlier ones."""
        self._write(self._laid_out(self.read()), "replace", self._live_writes()[-1].tag)

    def superseded_folders(self) -> list[str]:
        """Return the directories that reads no longer need, for a retention policy to expire.

        Keep the ``_SUCCESS`` marker of any input that might be replayed, as it records the tag.
        """
        active = self._live_writes()
        return [write.path for write in self._writes() if write not in active]

    def _versions(self, upserts: Sequence[_Write], schema: StructType) -> DataFrame:
        rows = self.spark.read.schema(schema).parquet(
            *[write.path for write in upserts]
        )
        source_dir = F.regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1)
        return rows.withColumn("_folder", source_dir)

    def _latest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self._required_key()).orderBy(F.desc("_folder"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .where("_age = 1")
            .drop("_folder", "_age")
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self.order) if self.order else rows

    def _merge_recent(self) -> None:
        """Compact the latest directories while enough of them cover a similar number of writes.

        A full compaction runs only once the upserts hold at least as many bytes as the base data.
        """
        while True:
            active = self._live_writes()
            recent = _get_recent_writes(active)
            if len(recent) < COMPACTION_INTERVAL:
                return
            if self.key:
                base_bytes, *upsert_bytes = (
                    files.total_bytes(self.spark, w.path) for w in active
                )
                if sum(upsert_bytes) >= base_bytes:
                    self.compact()
                    return
                rows = self._latest(self._versions(recent, self.read().schema))
            else:
                rows = self.spark.read.parquet(
                    *[write.path for write in recent], mergeSchema=True
                )
            last = recent[-1]
            self._write(
                self._laid_out(rows), last.mode, last.tag, since=recent[0].since
            )

    def _required_key(self) -> list[str]:
        if not self.key:
            raise ValueError(
                f"{self.path} takes upserts, so it must be opened with its key"
            )
        return list(self.key)

    def _writes(self) -> list[_Write]:
        markers = files.glob(self.spark, f"{self.path}/*.*.*.*/_SUCCESS")
        names = (_basename(marker.path.removesuffix("/_SUCCESS")) for marker in markers)
        return [_Write.at(f"{self.path}/{name}") for name in names]

    def _head(self) -> list[_Write]:
        """Return the writes active when the last write began, plus that write, even if it failed."""
        try:
            line = files.read_first_line(self.spark, f"{self.path}/_head")
        except Py4JJavaError:
            return []
        names = (
            line.removesuffix(_HEADER_TERMINATOR).split()
            if line.endswith(_HEADER_TERMINATOR)
            else []
        )
        return [_Write.at(f"{self.path}/{name}") for name in names]

    def _is_noted(self, tag: str) -> bool:
        name = files.read_first_line(self.spark, f"{self.path}/_tags/{tag}")
        return bool(name) and files.exists(self.spark, f"{self.path}/{name}/_SUCCESS")

    def _live_writes(self) -> list[_Write]:
        writes = self._head() or self._writes()
        if writes and not files.exists(self.spark, f"{writes[-1].path}/_SUCCESS"):
            writes.pop()
        active: list[_Write] = []
        for write in writes:
            active = [earlier for earlier in active if earlier.number < write.since] + [
                write
            ]
        return active

    def _announce(self, mode: str, tag: str, since: int = 0) -> str:
        """Allocate the next write's directory and register it in ``_tags`` and ``_head``."""
        if not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"A tag holds only letters, digits, '-' and '_', not {tag!r}"
            )
        active = self._live_writes()
        number = max((write.number for write in active), default=0) + 1
        version_range = f"{number:010d}-{since}" if since else f"{number:010d}"
        pending = _Write.at(
            f"{self.path}/{version_range}.{mode}.{tag}.{uuid.uuid4().hex[:8]}"
        )
        for write in [pending] if self._head() else [*self._writes(), pending]:
            if write.tag and not self._is_noted(write.tag):
                files.write_line(
                    self.spark, f"{self.path}/_tags/{write.tag}", _basename(write.path)
                )
        names = " ".join(_basename(write.path) for write in [*active, pending])
        files.write_line(self.spark, f"{self.path}/_head", names + _HEADER_TERMINATOR)
        return pending.path

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        tag: str,
        partition_by: Sequence[str] = (),
        since: int = 0,
    ) -> None:
        output_dir = self._announce(mode, tag, since)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(output_dir, partitionBy=list(partition_by) or None)


@dataclass(frozen=True)
class Warehouse:
    """A directory of stored tables."""

    spark: SparkSession
    path: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts until the Spark application ends."""
        return cls(spark, create_scratch_dir(spark))

    def table(
        self, name: str, key: Sequence[str] = (), order: Sequence[str] = ()
    ) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", tuple(key), tuple(order))

    def store(self, name: str, rows: DataFrame, tag: str = "") -> DataFrame:
        """Replace a table with ``rows``, unless its latest write has ``tag``, and read it back."""
        table = self.table(name)
        table.replace(rows, tag)
        return table.read(rows.schema)

    def sportsbook(self) -> Sportsbook:
        """Return the source tables as last loaded into this warehouse."""
        return Sportsbook(
            self.spark, lambda name: self.table(name).read(TABLES[name].ddl)
        )
