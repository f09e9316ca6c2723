"""Small DataFrames built from Python values, such as a catalogue or model weights."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame, using Arrow to avoid starting a Python worker."""
    names = StructType.fromDDL(schema).names
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(names)}
    )
    return spark.createDataFrame(table, schema).coalesce(1)
