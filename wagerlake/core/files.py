"""File utilities built on the Hadoop FileSystem API, so they support any URI Spark can read."""

from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str
    size: int
    modified: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """Return the files and directories that match ``pattern``, sorted by path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        FileEntry(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def list_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory's contents, or ``path`` itself if it is a file or an empty directory."""
    return glob(spark, f"{path}/*") or glob(spark, path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a file, or an empty string if the file is missing or empty."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(filesystem.open(hadoop_path), "UTF-8")
    )
    with closing(reader):
        return reader.readLine() or ""


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write ``line`` to a file, overwriting any existing content."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(bytearray(line.encode()))
