"""Vectorized text batch processing with NumPy, avoiding Python loops over bytes or words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

Result = TypeVar("Result")

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Intermediate arrays are tens of times larger than the text, so batches are processed in chunks.
PIECE_BYTES = 1 << 20
# Per-row overhead added to the text size, which also limits the number of rows per chunk.
_ROW_BYTES = 512

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position in that segment, given segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def iter_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices; only a slice's last item can push it over ``budget``."""
    starts = np.unique(sizes_to_offsets(sizes)[:-1] // budget, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the size of each list."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array and the size of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, treating nulls as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_text_batch(texts: pa.Array, budget: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Split a batch at row boundaries into contiguous chunks of about ``budget`` bytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    return (texts[row_slice] for row_slice in iter_slices(sizes, budget))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap, where they cannot spill to disk.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def release_memory(result: Result) -> Result:
    """Release unused Arrow pool memory to the OS and return ``result`` unchanged.

    Python workers are reused across tasks and would otherwise stay at their peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return result


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    budget: int = PIECE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each text batch in chunks."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return release_memory(
            pa.concat_arrays([func(chunk) for chunk in split_text_batch(texts, budget)])
        )

    return F.arrow_udf(apply_in_chunks, return_type)


@dataclass(frozen=True)
class Words:
    """A tokenized text batch, stored as word spans in a byte buffer with A-Z lowercased."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Tokenize texts on the given ASCII separators."""
        data, text_offsets = to_utf8_buffer(texts)
        lowercased = data.tobytes().lower()
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(lowercased.translate(is_word_byte), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        padded = np.frombuffer(lowercased + bytes(8), np.uint8)
        return cls(padded, starts, ends, np.searchsorted(starts, text_offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.offsets, indices, side="right") - 1

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow binary array."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        word_idx, byte_idx = ragged_indices(lengths)
        buffers = [
            pa.py_buffer(sizes_to_offsets(lengths)),
            pa.py_buffer(self.data[starts[word_idx] + byte_idx]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(indices), [None, *buffers])

    def hashes(
        self, indices: np.ndarray | slice = slice(None), max_bytes: int | None = None
    ) -> np.ndarray:
        """Compute a 64-bit hash of each selected word, or of its first ``max_bytes`` if set."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        if max_bytes:
            lengths = np.minimum(lengths, max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            ) + remaining.view(np.uint64)

        hashes = hash_block(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        segment_ids, block_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[segment_ids]
        offset = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            mix64(hash_block(starts[word_idx] + offset, lengths[word_idx] - offset)),
        )
        return hashes
