"""Build the shingle set of each distinct text, ordered by ascending document frequency.

One row per shingle would shuffle several times the size of the corpus. Instead, texts are
hash-partitioned into blocks and shingles into buckets. Each block sends each bucket one packed
array of its distinct shingles and receives a one-byte frequency level per shingle. Even a shingle
that occurs in a third of all texts therefore adds only one entry per block to its bucket.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.llm.batches import (
    WHITE_SPACE,
    Words,
    to_list_array,
    flatten_list_array,
    mix64,
    split_text_batch,
    ragged_indices,
    release_memory,
)

BLOCK_BYTES = 4 << 20
_BLOCKS_PER_BUCKET = 2

_COUNTS_SCHEMA = "bucket int, block int, keys array<int>, counts array<int>"
_LEVELS_SCHEMA = "bucket int, block int, levels array<tinyint>"
_SETS_SCHEMA = (
    "address string, doc_id bigint, copies bigint, size bigint, "
    "prefix array<bigint>, indexed bigint, rest array<bigint>, family bigint"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (``words``) and minimum Jaccard similarity (``percent``) for matching texts."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word and a percentage from 1 to 100"
            )

    def needed_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared shingles for sets of these sizes to be similar."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def probe_prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to contain a shingle of any similar set."""
        return size + (-self.percent * size // 100) + 1

    def index_prefix(self, size: np.ndarray) -> np.ndarray:
        """Like ``probe_prefix``, but only for similar sets that are at least as large."""
        return size - self.needed_overlap(size, size) + 1


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the number of shingles per text."""
    words = Words.split(texts, WHITE_SPACE)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    text_idx, pos = ragged_indices(counts)
    start = words.offsets[text_idx] + pos
    end = words.offsets[text_idx + 1]
    # Pad texts shorter than one shingle with a sentinel word hash.
    word_hashes = np.append(words.hashes(), np.uint64(0))
    hashes = np.zeros(len(start), np.uint64)
    for offset in range(width):
        hashes = mix64(
            hashes + word_hashes[np.where(start + offset < end, start + offset, -1)]
        )
    return hashes, counts


def _build_postings(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles, their document frequencies and their postings."""
    hashed = [
        _hash_shingles(batch, width)
        for chunk in block["text"].chunks
        for batch in split_text_batch(chunk)
    ]
    hashes, counts = map(np.concatenate, zip(*hashed))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[order]
    is_new_shingle, is_new_text = np.ones((2, len(hashes)), bool)
    is_new_shingle[1:], is_new_text[1:] = hashes[1:] != hashes[:-1], ids[1:] != ids[:-1]
    is_distinct = is_new_shingle | is_new_text
    doc_freqs = np.diff(
        np.flatnonzero(is_new_shingle[is_distinct]), append=is_distinct.sum()
    )
    return hashes[is_new_shingle], doc_freqs, ids[is_distinct]


def _count_block_shingles(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Count the texts in a block that contain each shingle, returning one row per bucket.

    The high 32 bits of a hash select its bucket, and the low 32 bits are its key in that bucket.
    """
    shingles, doc_freqs, _ = _build_postings(block, width)
    bucket, sizes = np.unique(
        (shingles >> 32) * np.uint64(num_buckets) >> 32, return_counts=True
    )
    return pa.table(
        {
            "bucket": bucket.astype(np.int32),
            "block": pa.repeat(block["block"][0], len(bucket)),
            "keys": to_list_array(shingles.astype(np.int32), sizes),
            "counts": to_list_array(doc_freqs.astype(np.int32), sizes),
        }
    )


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Return the level, floor(log2(global document frequency)), of each block's shingles.

    Shingles with colliding keys are counted together, which can move them later in the sort order.
    This affects all blocks equally, and any globally consistent order finds the same links.
    """
    keys, sizes = flatten_list_array(bucket["keys"])
    _, key_idx = np.unique(keys, return_inverse=True)
    doc_freqs = np.bincount(key_idx, weights=flatten_list_array(bucket["counts"])[0])
    levels = np.log2(doc_freqs).astype(np.int8)[key_idx]
    return bucket.select(["bucket", "block"]).append_column(
        "levels", to_list_array(levels, sizes)
    )


def _sort_block_shingles(
    block: pa.Table, level_table: pa.Table, config: SimilarityConfig
) -> pa.Table:
    """Sort each text's shingles by frequency level and hash, and extract its prefix.

    Shingles unique to one text sort first and can never match, so they are counted but not stored.
    A text whose entire prefix is unique has no similar texts, so none of its shingles are stored.
    """
    shingles, doc_freqs, text_idx = _build_postings(block, config.words)
    levels, _ = flatten_list_array(level_table.sort_by("bucket")["levels"])
    shingle = np.repeat(shingles.view(np.int64), doc_freqs)
    level = np.repeat(levels, doc_freqs)
    size = np.bincount(text_idx, minlength=len(block))
    num_singletons = np.bincount(text_idx[level == 0], minlength=len(block))
    prefix_len = np.clip(config.probe_prefix(size) - num_singletons, 0, size)
    num_shared = np.where(prefix_len > 0, size - num_singletons, 0)

    shared_idx = np.flatnonzero((level > 0) & (prefix_len > 0)[text_idx])
    rank = text_idx[shared_idx].astype(np.int64) << 8 | level[shared_idx]
    order = np.argsort(rank, kind="stable")
    shingle = shingle[shared_idx[order]]
    rank = rank[order]
    row_idx, pos = ragged_indices(num_shared)
    in_prefix = pos < prefix_len[row_idx]
    # Near-duplicates differ in their rarest shingles, but usually share the first shingle at the
    # highest frequency level in their prefixes.
    family = np.zeros(len(block), np.int64)
    family[prefix_len > 0] = shingle[
        np.searchsorted(rank, rank[pos == prefix_len[row_idx] - 1])
    ]
    return pa.table(
        {
            **{name: block[name] for name in ("address", "doc_id", "copies")},
            "size": size,
            "prefix": to_list_array(shingle[in_prefix], prefix_len),
            "indexed": config.index_prefix(size) - num_singletons,
            "rest": to_list_array(shingle[~in_prefix], num_shared - prefix_len),
            "family": family,
        }
    )


def build_ordered_shingle_sets(
    docs: DataFrame,
    text_stats: DataFrame,
    config: SimilarityConfig,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per distinct text, with its set ``size`` and the shingles that could match.

    ``docs`` has doc_id, address and text. ``text_stats`` has the minimum doc_id, number of copies
    and size in bytes for each address. In the result, the first ``indexed`` shingles of ``prefix``
    belong to the index prefix. Texts with the same ``family`` share a prefix shingle.
    """
    num_blocks = math.ceil(
        (text_stats.agg(F.sum(F.col("bytes") + 1)).first()[0] or 1) / block_bytes
    )
    num_buckets = math.ceil(num_blocks / _BLOCKS_PER_BUCKET)
    # Partitioning by doc_id spreads duplicates across blocks. Only the block with the lowest doc_id
    # keeps the text.
    unioned = union_all([docs, text_stats.drop("bytes")])
    unioned = unioned.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")
    )
    by_block = (
        unioned.repartition("block")
        .groupBy("block", "address")
        .agg(
            F.min("doc_id").cast("bigint").alias("doc_id"),
            F.max("copies").alias("copies"),
            F.first("text", ignorenulls=True).alias("text"),
        )
        .where("copies IS NOT NULL")
        .groupBy("block")
    )
    counts = by_block.applyInArrow(
        lambda block: release_memory(
            _count_block_shingles(block, config.words, num_buckets)
        ),
        _COUNTS_SCHEMA,
    )
    levels = counts.groupBy("bucket").applyInArrow(
        lambda bucket: release_memory(_compute_frequency_levels(bucket)), _LEVELS_SCHEMA
    )
    return by_block.cogroup(levels.groupBy("block")).applyInArrow(
        lambda block, level_table: release_memory(
            _sort_block_shingles(block, level_table, config)
        ),
        _SETS_SCHEMA,
    )
