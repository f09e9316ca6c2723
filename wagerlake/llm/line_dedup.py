"""Remove boilerplate lines that appear on many distinct sites.

Distinct sites per line are estimated with HyperLogLog sketches, which are merged map-side before
the shuffle, so even a line on a third of all pages causes no skew. Only lines whose estimate is too
close to the threshold are counted exactly. Implemented entirely with native Spark expressions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension
from wagerlake.core.scratch import materialise
from wagerlake.llm.columns import let, pack_rows, unpack_rows

# Skip the exact count only if the estimate is this many standard errors from the threshold.
_SKETCH_ERROR_MARGIN = 6


def _line_occurrences(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return one narrow row per non-blank line, with its location, line hash and site hash."""
    site = F.col(site) if isinstance(site, str) else site
    site_hash = F.when(site.isNotNull(), F.xxhash64(site)).alias("site")
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), site_hash, "text"
    )
    exploded = F.posexplode(F.split("text", "\n")).alias("place", "line")
    lines = texts.select("doc_id", "text_hash", "site", exploded)
    trimmed = F.btrim("line", F.lit(" \t\r"))
    return lines.where(trimmed != "").withColumn("line", F.xxhash64(trimmed))


def _find_frequent_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, with its minimum id as ``first_doc``."""
    margin = 1 + _SKETCH_ERROR_MARGIN * min_sites * 1.04 / math.sqrt(1 << sketch_bits)
    estimates = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.min("doc_id").alias("first_doc"),
    )
    candidates = materialise(estimates.where(F.col("sites") >= min_sites - margin))
    above_margin = F.col("sites") > min_sites + margin
    verified = (
        join_dimension(
            occurrences.select("line", "site"), candidates.where(~above_margin), "line"
        )
        .groupBy("line", "first_doc")
        .agg(F.count_distinct("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return materialise(
        candidates.where(above_margin).unionByName(verified).drop("sites")
    )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(
            F.transform(remaining, lambda position: lines[position]), "\n"
        )

    return F.when(positions.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 8,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``; add ``n_lines_removed``.

    Lines are trimmed and compared by 64-bit hash. With ``keep_first``, each line is kept in the
    lowest ``doc_id`` that contains it, preserving one copy of widely syndicated text.

    Every row is returned, including duplicates, and a text with all lines removed becomes empty.
    Blank lines and null texts are unchanged. A row with a null site does not add to site counts,
    and a row with a null id is never the first occurrence; both are still cleaned.
    """
    occurrences = materialise(_line_occurrences(docs, site))
    matches = join_dimension(
        occurrences, _find_frequent_lines(occurrences, min_sites, sketch_bits), "line"
    )
    if keep_first:
        matches = matches.where("doc_id IS NULL OR doc_id != first_doc")
    join_key = F.struct("doc_id", "text_hash").alias("key")
    removals = matches.groupBy(join_key).agg(F.collect_set("place").alias("places"))
    packed = pack_rows(
        docs, key=F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    return unpack_rows(
        packed.join(removals, "key", "left"),
        text=_remove_lines_at(F.col("row.text"), F.col("places")),
        n_lines_removed=F.zeroifnull(F.array_size("places")).cast("bigint"),
    )
