"""Count-based quality filtering with heuristic rules and a likelihood ratio (Xie et al., 2023).

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets models trusted
documents and another models the raw corpus. A document's score is the log ratio of the two,
averaged over its n-grams to normalise for length. Everything runs as Spark expressions.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.llm.columns import (
    let,
    text_or_empty,
    tokens,
    array_sum,
    with_struct_fields,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Log ratios are stored as fixed-point integers so that their sums are exact on any machine.
_SCALE = 1_000_000


def _ngram_buckets(
    all_tokens: Column, token: Column, pos: Column, n_buckets: int
) -> list[Column]:
    """Return the hash buckets of a token and of the bigram that ends with it."""
    unigram = F.hash(token)
    bigram = F.hash(unigram, F.get(all_tokens, pos - 1))
    return [F.pmod(ngram, F.lit(n_buckets)) for ngram in (unigram, bigram)]


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 15,
    max_trusted: int = 500_000,
) -> list[int]:
    """Return the log ratio of each bucket's frequency in ``trusted`` documents to that in ``docs``.

    All n-grams are counted in a single pass, and the trusted doc_ids are broadcast to avoid
    shuffling the documents. If there are more than ``max_trusted``, that many are sampled by hash.

    Both distributions are smoothed in proportion to their size, so an empty bucket has a log ratio
    of 0. If there are no trusted documents, all log ratios are 0.
    """
    ids = (
        trusted.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    ids = F.broadcast(ids.withColumn("is_trusted", F.lit(True)))
    flagged_docs = docs.select("doc_id", "text").join(ids, "doc_id", "left")
    tokenized = flagged_docs.select(
        "is_trusted", F.explode(F.array(tokens())).alias("tokens")
    )
    ngrams = _ngram_buckets(F.col("tokens"), F.col("token"), F.col("place"), n_buckets)
    counts = (
        tokenized.select("*", F.posexplode("tokens").alias("place", "token"))
        .select("is_trusted", F.explode(F.array(*ngrams)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("is_trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )
    target_share = sum(row.target for row in counts) / max(
        1, sum(row.raw for row in counts)
    )
    log_ratios = [0] * n_buckets
    for bucket, target, raw in counts:
        log_ratios[bucket] = round(
            _SCALE * math.log((target + 1) / (raw * target_share + 1))
        )
    return log_ratios


def _mean_log_ratio(log_ratios: Sequence[int]) -> Column:
    lookup = F.from_json(
        F.lit(json.dumps(list(log_ratios), separators=(",", ":"))), "array<int>"
    )

    def compute_mean(all_tokens: Column) -> Column:
        def score_token(token: Column, pos: Column) -> Column:
            unigram, bigram = _ngram_buckets(all_tokens, token, pos, len(log_ratios))
            return lookup[unigram] + lookup[bigram]

        ngram_count = 2.0 * F.greatest(F.size(all_tokens), F.lit(1))
        return array_sum(F.transform(all_tokens, score_token)) / ngram_count / _SCALE

    return let(tokens(), compute_mean)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, comparing n-grams by 64-bit hash."""

    def hash_ngram(first_word: Column, start: Column) -> Column:
        return F.xxhash64(
            first_word, *(words[start + i] for i in range(1, REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, pos: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_entries, pos + step)["hash"] for step in (-1, 1)
            )
            return (prev_hash == entry["hash"]) | (next_hash == entry["hash"])

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, pos: Column) -> Column:
            return F.least(start - F.get(starts, pos - 1), F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(starts, count_new_words))

    def count_from_hashes(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda h, pos: F.struct(h.alias("hash"), pos.alias("start"))
        )
        starts = let(F.sort_array(entries), find_duplicate_starts)
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return let(F.transform(first_words, hash_ngram), count_from_hashes)


def _quality_metrics(text: Column, words: Column, log_ratios: Sequence[int]) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        _mean_log_ratio(log_ratios).alias("log_ratio"),
    )


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[int], min_log_ratio: float = -0.25
) -> DataFrame:
    """Add count metrics over the full ``text``, plus ``log_ratio``, ``base_failed`` and ``kept``.

    The metrics are n_words (split on ASCII whitespace), word_chars, n_symbols, n_dup_lines and
    n_repeat_words. A text fails the heuristic rules if it has fewer than 10 words, or if more than
    20% of its words are in duplicate 5-grams. It is kept if it passes the rules and scores at least
    ``min_log_ratio``. The default allows its typical n-gram to be about 20% rarer in trusted text.

    Null or empty text has zero counts and a score of 0, and fails the rules. Rows, including
    duplicates, are evaluated independently and without a shuffle.
    """
    text = text_or_empty()
    words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    scored = with_struct_fields(
        docs, let(words, lambda arr: _quality_metrics(text, arr, log_ratios))
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    passes_filter = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return scored.withColumns({"base_failed": base_failed, "kept": passes_filter})
