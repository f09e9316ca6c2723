"""Detect benchmark passages in documents to keep evaluation data out of the training set.

Benchmark n-grams are compiled into Wu-Manber tables and shipped to the executors, so documents are
searched without a shuffle. A benchmark too large for one set of tables is searched shard by shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension, union_all
from wagerlake.core.scratch import materialise
from wagerlake.llm.batches import (
    NOT_ALPHANUMERIC,
    Words,
    to_list_array,
    ragged_indices,
    text_udf,
)
from wagerlake.llm.columns import content_hash, pack_rows, unpack_rows
from wagerlake.llm.wu_manber import PatternSet

_MATCH_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
)
_PIECE_BYTES = 4 << 20


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


class _BenchmarkShard:
    """Index of a shard's distinct n-grams, grouped by length and mapped to their benchmark items."""

    def __init__(self, items: pa.Table, ngram_size: int):
        self.item_ids = items["item_id"].combine_chunks()
        words = Words.split(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        strings = words.strings(np.arange(len(words)))
        word_ids = strings.dictionary_encode().indices.to_numpy()
        lengths = np.minimum(words.counts, ngram_size)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx, offset = ragged_indices(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            starts = words.offsets[item_idx] + offset
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            _, unique_idx, pattern_idx = np.unique(ngrams, True, True, axis=0)
            patterns = PatternSet.build(words, strings, starts[unique_idx], length)
            self.tables.append((patterns, *_distinct_pairs(pattern_idx, item_idx)))

    def find(self, texts: pa.Array) -> pa.StructArray:
        words = Words.split(texts, NOT_ALPHANUMERIC)
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for patterns, posting_patterns, posting_items in self.tables:
            starts, pattern_idx = patterns.search(words)
            for offset in range(patterns.length):
                is_hit[starts + offset] = True
            text_idx, pattern_idx = _distinct_pairs(words.text_of(starts), pattern_idx)
            first_posting = np.searchsorted(posting_patterns, pattern_idx)
            match_idx, offset = ragged_indices(
                np.searchsorted(posting_patterns, pattern_idx, side="right")
                - first_posting
            )
            text_item_pairs.append(
                (text_idx[match_idx], posting_items[first_posting[match_idx] + offset])
            )

        def group_by_text(
            values: np.ndarray | pa.Array, text_idx: np.ndarray
        ) -> pa.ListArray:
            return to_list_array(values, np.bincount(text_idx, minlength=len(texts)))

        hits = np.flatnonzero(is_hit)
        hit_text_idx = words.text_of(hits)
        hit_words = group_by_text(
            (hits - words.offsets[hit_text_idx]).astype(np.int32), hit_text_idx
        )
        text_idx, item_idx = _distinct_pairs(
            *map(np.concatenate, zip(*text_item_pairs))
        )
        fields = (
            words.counts,
            hit_words,
            group_by_text(self.item_ids.take(item_idx), text_idx),
        )
        return pa.StructArray.from_arrays(fields, ["n_words", "hit_words", "item_ids"])


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate ``docs`` with matches between their ``text`` and the ``benchmark`` (item_id, text).

    Words are runs of letters and digits, with A-Z lowercased. Every ``ngram_size``-word sequence
    of an item is searched for, and shorter items must match in full. Adds ``n_words`` and two
    sorted arrays: ``hit_words`` (zero-based positions of the words in any match) and
    ``item_ids`` (distinct, as strings).

    Null and empty texts have no words. Items are deduplicated, and an item with a null id counts
    towards ``hit_words`` but not ``item_ids``. Every row of ``docs`` is returned. About
    ``shard_bytes`` of the benchmark are held in memory at a time; each additional shard costs one
    more scan of the documents.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_shards = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / shard_bytes)

    def search_shard(shard: int) -> Column:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        return text_udf(
            _BenchmarkShard(shard_items.toArrow(), ngram_size).find,
            _MATCH_SCHEMA,
            _PIECE_BYTES,
        )("text")

    def materialise_shard_hits(shard: int) -> DataFrame:
        matches = docs.select(
            content_hash().alias("address"), F.inline(F.array(search_shard(shard)))
        )
        return materialise(matches.where("size(hit_words) > 0").distinct())

    hit_cols = {name: F.col("found")[name] for name in ("hit_words", "item_ids")}
    packed = pack_rows(docs, found=search_shard(0), address=content_hash())
    if n_shards > 1:
        extra_hits = union_all(map(materialise_shard_hits, range(1, n_shards))).groupBy(
            "address"
        )
        extra_hits = extra_hits.agg(
            *(F.flatten(F.collect_list(name)).alias(name) for name in hit_cols)
        )
        packed = join_dimension(packed, extra_hits, "address", "left")
        hit_cols = {
            name: F.array_union(hits, F.coalesce(name, hits))
            for name, hits in hit_cols.items()
        }
    sorted_cols = {
        name: F.sort_array(F.array_compact(hits)) for name, hits in hit_cols.items()
    }
    sorted_cols["item_ids"] = F.array_distinct(sorted_cols["item_ids"])
    return unpack_rows(packed, n_words=F.col("found.n_words"), **sorted_cols)
