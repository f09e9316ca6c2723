"""Multi-pattern matching (Wu and Manber, 1994), with words as the alphabet.

A cursor hashes the block of words at the end of a potential match. A shift table gives the
distance to the next possible match, so most words are never hashed. When the shift is zero,
patterns with the same last block and first word are compared with the text, byte for byte.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagerlake.llm.batches import Words, mix64, ragged_indices, iter_slices

# Words per lane. The text is split into lanes whose cursors advance in one vectorised step.
_LANE_WORDS = 128
_SLOTS_PER_BLOCK = 8
_CANDIDATE_BATCH_SIZE = 1 << 18


def _block_hashes(words: Words, ends: np.ndarray, block_size: int) -> np.ndarray:
    """Hash the blocks ending at the given word indices (inclusive)."""
    hashes = np.zeros(len(ends), np.uint64)
    for word_hashes in words.hashes(
        (ends - np.arange(block_size)[:, None]).ravel()
    ).reshape(block_size, -1):
        hashes = mix64(hashes + word_hashes)
    return hashes


def _bucket_keys(
    words: Words, starts: np.ndarray, length: int, block_size: int
) -> np.ndarray:
    """Pack each sequence's last-block hash (high 32 bits) and first-word hash (low 32 bits)."""
    return (
        _block_hashes(words, starts + length - 1, block_size) << 32
        | words.hashes(starts) >> 32
    )


@dataclass(frozen=True)
class PatternSet:
    """Equal-length patterns. Shorter ones go in a separate set, as they would limit the shifts."""

    length: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    """The bucket key of each pattern, in ascending order."""
    numbers: np.ndarray
    """The original input index of each pattern, aligned with ``keys``."""
    firsts: np.ndarray
    """The start offset of each pattern in ``strings``, aligned with ``keys``."""
    strings: pa.Array

    @classmethod
    def build(
        cls, words: Words, strings: pa.Array, starts: np.ndarray, length: int
    ) -> Self:
        """Index the patterns at ``starts`` in ``words``. ``strings`` holds each word's bytes."""
        block_size = min(length, 3 if length > 5 else 2)
        distance_to_end = np.full(len(words), length)
        for offset in range(block_size - 1, length):
            distance_to_end[starts + offset] = length - 1 - offset
        block_ends = np.flatnonzero(distance_to_end < length)
        num_slots = 1 << (_SLOTS_PER_BLOCK * len(block_ends)).bit_length()
        shifts = np.full(num_slots, length - block_size + 1, np.min_scalar_type(length))
        slots = _block_hashes(words, block_ends, block_size) & np.uint64(num_slots - 1)
        np.minimum.at(shifts, slots, distance_to_end[block_ends].astype(shifts.dtype))
        keys = _bucket_keys(words, starts, length, block_size)
        order = np.argsort(keys)
        return cls(
            length, block_size, shifts, keys[order], order, starts[order], strings
        )

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match, including overlaps."""
        starts = self._stops(words) - (self.length - 1)
        starts = starts[
            starts + self.length <= words.offsets[words.text_of(starts) + 1]
        ]
        keys = _bucket_keys(words, starts, self.length, self.block)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, side="right") - bucket_starts
        matches = [(starts[:0], starts[:0])]
        for batch in iter_slices(bucket_sizes, _CANDIDATE_BATCH_SIZE):
            indices, offsets = ragged_indices(bucket_sizes[batch])
            matches.append(
                self._confirm(
                    words,
                    starts[batch][indices],
                    bucket_starts[batch][indices] + offsets,
                )
            )
        starts, pattern_indices = map(np.concatenate, zip(*matches))
        return starts, self.numbers[pattern_indices]

    def _stops(self, words: Words) -> np.ndarray:
        """Return the word indices with a zero shift, where a match could end."""
        cursors = np.arange(self.length - 1, len(words), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            slots = _block_hashes(words, cursors, self.block) & np.uint64(
                len(self.shifts) - 1
            )
            shifts = self.shifts[slots]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _confirm(self, words: Words, starts: np.ndarray, pattern_indices: np.ndarray):
        """Return the candidates that match their pattern exactly."""
        for offset in range(self.length):
            expected = self.strings.take(self.firsts[pattern_indices] + offset)
            is_match = pc.equal(words.strings(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            pattern_indices = pattern_indices[is_match]
        return starts, pattern_indices
