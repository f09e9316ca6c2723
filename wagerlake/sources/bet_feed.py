"""Parser for the bet feed: raw CSV lines of new, settled and corrected bets.

Spark's CSV reader silently repairs malformed input, such as by rounding amounts or closing an
unmatched quote. The feed needs strict parsing, so lines are split and validated with regexes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.sources.schema import BETS, ID, MONEY, TIME

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

_HEADER_PREFIX = "bet_id,"
_NULLABLE_COLUMNS = ("user_id", "actual_payout", "settled_ts")

# Matches one RFC 4180 field. Possessive quantifiers prevent backtracking on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

# Required text format for each non-string type. Year 0000 is invalid.
_FORMATS = {
    ID: r"[0-9]{1,18}",
    MONEY: r"-?[0-9]{1,10}([.][0-9]{1,2})?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def is_skipped() -> Column:
    """Return a predicate for empty and header lines, which are neither accepted nor rejected."""
    return (F.col("line") == "") | F.col("line").startswith(_HEADER_PREFIX)


def _split_fields() -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    line = F.col("line")

    def unquote(field: Column) -> Column:
        content = F.substr(field, F.lit(2), F.length(field) - 2)
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(quoted_fields, unquote),
    )


def _field_error(name: str, text: Column) -> Column:
    """Return a field's validation error, or null if it is valid."""
    data_type = BETS.columns[name]
    error = F.when(text == "", None if name in _NULLABLE_COLUMNS else f"missing {name}")
    if data_type not in _FORMATS:
        return error
    is_valid = text.rlike(rf"\A{_FORMATS[data_type]}\z") & F.isnotnull(name)
    return error.when(~is_valid, f"malformed {name}")


def parse_feed(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``outcome``, the ``reason`` if rejected, and the bet's columns if accepted.

    Malformed lines never fail the job. Validation covers format only, not business rules, and
    values are never trimmed or rounded. ``lines_df`` may be a streaming DataFrame.
    """
    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(BETS.columns)
    }
    typed_fields = {
        name: F.nullif(text, F.lit("")).try_cast(BETS.columns[name])
        for name, text in raw_fields.items()
    }
    count_error = F.format_string(
        f"%d fields instead of {len(raw_fields)}", F.size("fields")
    )
    reason = (
        F.when(is_skipped(), None)
        .when(F.isnull("fields"), "broken quoting")
        .when(F.size("fields") != len(raw_fields), count_error)
        .otherwise(
            F.coalesce(*(_field_error(name, text) for name, text in raw_fields.items()))
        )
    )
    outcome = (
        F.when(is_skipped(), SKIPPED)
        .when(F.isnull("reason"), ACCEPTED)
        .otherwise(REJECTED)
    )
    is_accepted = F.col("outcome") == ACCEPTED
    # Predicate pushdown inlines a column's expression into every filter on it, but stops at an
    # explode. The two single-element explodes ensure each line is split and validated only once.
    return (
        lines_df.withColumn("fields", F.explode(F.array(_split_fields())))
        .withColumns(typed_fields)
        .withColumn("reason", F.explode(F.array(reason)))
        .withColumn("outcome", outcome)
        .select(
            *lines_df.columns,
            "outcome",
            "reason",
            *(F.when(is_accepted, F.col(name)).alias(name) for name in typed_fields),
        )
    )


def accepted_bets(parsed_df: DataFrame) -> DataFrame:
    """Return accepted lines as typed bets with their ingestion metadata."""
    return parsed_df.where(F.col("outcome") == ACCEPTED).drop(
        "line", "outcome", "reason"
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their rejection reasons."""
    return parsed_df.where(F.col("outcome") == REJECTED).drop("outcome", *BETS.columns)
