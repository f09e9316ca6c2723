"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of letters and digits, or of ASCII punctuation. Non-ASCII characters count as letters.
_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|\p{Punct}+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Coalesce null text to the empty string."""
    return F.coalesce(column, F.lit(""))


def content_hash(column: Column | str = "text") -> Column:
    """Return the SHA-256 hex digest of the text. Null hashes the same as the empty string."""
    return F.sha2(text_or_empty(column), 256)


def tokens(column: Column | str = "text") -> Column:
    """Split text into words and runs of punctuation. Null yields an empty array."""
    return F.regexp_extract_all(text_or_empty(column), F.lit(_TOKEN_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression every time a lambda references it, which would make a
    pass over the words of a text quadratic.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, value: acc + value)


def pack_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add ``temp_columns``, avoiding name collisions."""
    columns = (column.alias(name) for name, column in temp_columns.items())
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_rows(packed: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing columns of the same name."""
    names = packed.schema["row"].dataType.names
    row_columns = [
        new_columns.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return packed.select(
        *row_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive ``struct`` as columns, replacing any of the same name.

    Filters are not pushed down through a generator, so the struct is evaluated once regardless
    of downstream operations.
    """
    packed = pack_rows(df, fields=F.explode(F.array(struct)))
    names = packed.schema["fields"].dataType.names
    return unpack_rows(packed, **{name: F.col("fields")[name] for name in names})
