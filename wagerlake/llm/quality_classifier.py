"""Score document quality with a small convolutional network over raw bytes.

Each text is split into overlapping chunks, and each chunk passes through a convolution, max pooling
and a hidden layer. The hidden activations are then max- and mean-pooled across chunks to produce a
single probability. Bytes need no tokenizer, so any language and even garbled text can be scored.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.llm.batches import (
    to_utf8_buffer,
    sizes_to_offsets,
    ragged_indices,
    text_udf,
)
from wagerlake.llm.training import (
    sample_balanced_batch,
    sample_labelled_docs,
    logit,
    minimise,
    sigmoid,
)

CHUNK_BYTES = 128
FILTER_WIDTH = 4
# Adjacent chunks overlap by more than the filter width, so no byte n-gram is lost at a boundary.
CHUNK_STRIDE = 120

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_CHUNKS_PER_BATCH = 32
_BATCH_TEXTS = 24


class ByteNetwork(NamedTuple):
    """Weights of the byte-level convolutional network."""

    filters: np.ndarray
    """Convolution weights over one-hot bytes, indexed by (kernel offset, byte value, filter)."""
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, counts = _chunk_texts(texts)
        pooled = np.concatenate(
            [batch.max(axis=0) for batch in self._responses(chunks)]
        )
        _, features = self._describe(pooled, counts)
        return sigmoid((features @ self.output + self.output_bias).astype(np.float64))

    def gradients(
        self, texts: pa.Array, labels: np.ndarray, weights: np.ndarray
    ) -> "ByteNetwork":
        """Compute the gradient of the weighted log loss."""
        chunks, counts = _chunk_texts(texts)
        max_positions = np.concatenate(
            [batch.argmax(axis=0) for batch in self._responses(chunks)]
        )
        filter_idx = np.arange(max_positions.shape[1])
        max_indices = [
            (
                offset,
                np.take_along_axis(chunks, max_positions + offset, axis=1),
                filter_idx,
            )
            for offset in range(FILTER_WIDTH)
        ]
        pooled = sum(self.filters[index] for index in max_indices)
        activations, features = self._describe(pooled, counts)

        d_logit = weights * (
            sigmoid(features @ self.output + self.output_bias) - labels
        )
        d_max, d_mean = np.split(np.outer(d_logit, self.output), 2, axis=1)
        text_idx, _ = ragged_indices(counts)
        is_max = activations == features[text_idx, : activations.shape[1]]
        ties = np.add.reduceat(is_max, sizes_to_offsets(counts)[:-1], dtype=np.int64)
        d_activations = (
            is_max * (d_max / ties)[text_idx] + (d_mean / counts[:, None])[text_idx]
        )
        d_hidden = (d_activations * (1 - activations**2)).astype(self.hidden.dtype)
        d_pooled = d_hidden @ self.hidden.T
        d_filters = np.zeros_like(self.filters)
        for index in max_indices:
            np.add.at(d_filters, index, d_pooled)
        return ByteNetwork(
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logit @ features,
            d_logit.sum(),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs per batch of chunks, indexed by (position, chunk, filter)."""
        out_len = CHUNK_BYTES - FILTER_WIDTH + 1
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            conv_out = self.filters[0].take(batch[:out_len], axis=0)
            for offset in range(1, FILTER_WIDTH):
                conv_out += self.filters[offset].take(
                    batch[offset : offset + out_len], axis=0
                )
            yield conv_out

    def _describe(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations per chunk, and their concatenated max and mean per text."""
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        offsets = sizes_to_offsets(counts)[:-1]
        mean = np.add.reduceat(activations, offsets) / counts[:, None]
        return activations, np.hstack([np.maximum.reduceat(activations, offsets), mean])


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks and the count per text. Each text's last chunk is aligned to its end."""
    data, offsets = to_utf8_buffer(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 + (last_start + CHUNK_STRIDE - 1) // CHUNK_STRIDE
    text_idx, chunk_idx = ragged_indices(counts)
    starts = offsets[text_idx] + np.minimum(
        chunk_idx * CHUNK_STRIDE, last_start[text_idx]
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
    )
    chunks = windows[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = _PADDING
    return chunks, counts


def _sample_within_byte_limit(examples: DataFrame, bytes_per_class: int) -> pa.Table:
    """Collect up to ``bytes_per_class`` of untruncated examples per label, ordered by text hash."""
    hashed = examples.withColumn("draw", F.xxhash64("text"))
    sizes = hashed.select(
        "label", "draw", F.octet_length("text").alias("bytes")
    ).toPandas()
    sizes = sizes[sizes["bytes"] <= bytes_per_class].sort_values("draw")
    within_limit = sizes[sizes.groupby("label")["bytes"].cumsum() <= bytes_per_class]
    in_sample = F.lit(False)
    for label, max_hash in within_limit.groupby("label")["draw"].max().items():
        in_sample |= (F.col("label") == int(label)) & (F.col("draw") <= int(max_hash))
    sample = hashed.where(
        in_sample & (F.octet_length("text") <= bytes_per_class)
    ).toArrow()
    return sample.sort_by([("label", "ascending"), ("draw", "ascending")])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 3000,
    bytes_per_class: int = 16 << 20,
    filters: int = 16,
    hidden_units: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Fit the network to ``docs`` (doc_id, text) and ``labels`` (doc_id, label; 1 is high quality).

    Trains on a sample of untruncated texts, capped at ``examples_per_class`` documents and
    ``bytes_per_class`` bytes per label. If there are no examples, every text scores 0.9.
    """
    sample = sample_labelled_docs(docs, labels, examples_per_class, prior=0.9)
    examples = _sample_within_byte_limit(sample.examples, bytes_per_class)
    texts = examples["text"].combine_chunks()
    targets = examples["label"].to_numpy()
    rng = np.random.default_rng(seed)
    initial_weights = (
        rng.normal(0, 0.1, (FILTER_WIDTH, 256, filters)),
        rng.normal(0, filters**-0.5, (filters, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(2 * hidden_units),
        np.full(1, logit(sample.positive_share)),
    )
    network = ByteNetwork(*(values.astype(np.float32) for values in initial_weights))

    def compute_gradients(_step: int) -> ByteNetwork:
        indices, weights = sample_balanced_batch(
            rng, targets, _BATCH_TEXTS, sample.positive_share
        )
        return network.gradients(texts.take(indices), targets[indices], weights)

    if len(targets):
        minimise(network, compute_gradients, steps, rate=0.02)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add a ``quality`` column with the probability that the full ``text`` is high quality.

    Null text is scored as an empty string. Rows, including duplicates, are scored independently
    and without a shuffle.
    """
    score_udf = text_udf(lambda texts: pa.array(network.probabilities(texts)), "double")
    return docs.withColumn("quality", score_udf("text"))
