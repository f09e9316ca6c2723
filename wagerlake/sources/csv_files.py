"""Parallel I/O for RFC 4180 CSV files of any size.

All records are parsed by Spark's CSV reader, so results do not depend on file size. That reader
cannot split files with multiline values, so large multiline files are first rewritten as smaller
part files, split only at known record boundaries.
"""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagerlake.core import files
from wagerlake.core.joins import union_all
from wagerlake.core.scratch import materialise, create_scratch_dir

MAX_BYTES_PER_TASK = 256 << 20
MAX_RECORDS_PER_FILE = 1_000_000

# Escape quotes by doubling them, and preserve whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Match lines that end inside a quoted value, starting outside (_OPENS) or inside one (_STAYS_OPEN).
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_OPENS = rf"\A{_UNCLOSED_QUOTE_PATTERN}"
_STAYS_OPEN = rf'\A{_QUOTED_CONTENT_PATTERN}(?:\z|"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})'
# Without multiLine, Spark would split these lines at the carriage return or skip them as blank.
_IRREGULAR_LINE_PATTERN = r"\r[^\n]|\A[\x00-\x0C\x0E-\x20]++\r?\z"


def record_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that parses each file unsplit and in order, failing on malformed records."""
    return spark.read.options(
        header=True, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )


def _read_large_file(spark: SparkSession, path: str, header: StructType) -> DataFrame:
    line = F.col("value")
    is_quote_open = F.when(line.rlike(_OPENS), True).when(
        ~line.rlike(_STAYS_OPEN), False
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        line,
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.when(line.contains('"'), is_quote_open).alias("is_open"),
    )
    splits_df = materialise(
        lines_df.groupBy("split").agg(
            F.bool_or(F.col("is_open") | line.rlike(_IRREGULAR_LINE_PATTERN)).alias(
                "spans_lines"
            ),
            F.expr("min_by(value, line) FILTER (WHERE split = 0)").alias("header"),
            F.expr("min(line) FILTER (WHERE NOT is_open)").alias("first_end"),
            F.expr("max_by(is_open, line) FILTER (WHERE is_open IS NOT NULL)").alias(
                "ends_open"
            ),
        )
    )
    if splits_df.where("spans_lines").isEmpty():
        return record_reader(spark).csv(path, header, multiLine=False)

    # Each input split starts a new part, after any lines that may continue the previous record.
    preceding = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    part_start = F.expr("IF(continues AND first_end IS NULL, NULL, split)")
    splits_df = splits_df.withColumn(
        "continues", F.last("ends_open", ignorenulls=True).over(preceding)
    )
    splits_df = splits_df.withColumn("part_before", F.max(part_start).over(preceding))
    part_id = F.expr(
        "IF(continues AND line <= coalesce(first_end, line), part_before, split)"
    )
    # Prepend the header to every part; Spark also uses it to detect the line separator.
    headers_df = splits_df.withColumn("value", F.max("header").over(preceding)).where(
        part_start > 0
    )
    headers_df = headers_df.selectExpr("value", "split AS part", "split", "-1L AS line")
    parts_df = union_all(
        [headers_df, lines_df.join(splits_df, "split").withColumn("part", part_id)]
    )
    sorted_df = parts_df.repartition("part").sortWithinPartitions(
        "part", "split", "line"
    )
    parts_dir = f"{create_scratch_dir(spark)}/parts"
    sorted_df.select("value", "part").write.partitionBy("part").text(
        parts_dir, lineSep="\n"
    )
    return record_reader(spark).csv(parts_dir, header, recursiveFileLookup=True)


def _read_same_header_files(
    spark: SparkSession, entries: list[files.FileEntry]
) -> Iterator[DataFrame]:
    """Read files that share a header, yielding small files together and large ones separately."""
    schema = record_reader(spark).csv(entries[0].path).schema
    small_file_paths = [
        entry.path for entry in entries if entry.size <= MAX_BYTES_PER_TASK
    ]
    yield record_reader(spark).csv(small_file_paths, schema)
    for entry in entries:
        if entry.size > MAX_BYTES_PER_TASK:
            yield _read_large_file(spark, entry.path, schema)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns, merging schemas by column name."""
    files_by_header = defaultdict(list)
    for entry in files.list_files(spark, path):
        if entry.size and not entry.path.rpartition("/")[2].startswith(("_", ".")):
            files_by_header[files.read_first_line(spark, entry.path)].append(entry)
    if not files_by_header:
        return spark.range(0).select()
    return union_all(
        df
        for entries in files_by_header.values()
        for df in _read_same_header_files(spark, entries)
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV to a new directory so that every value round-trips unchanged."""
    string_df = rows.selectExpr(
        *(f"string(`{name}`) AS `{name}`" for name in rows.columns)
    )
    string_df.write.options(
        header=True, maxRecordsPerFile=MAX_RECORDS_PER_FILE, **_CSV_OPTIONS
    ).csv(path)
