"""Bounded sampling of labelled documents and an Adam optimiser for fitting small models."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.core.scratch import materialise
from wagerlake.llm.columns import text_or_empty


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` hashes to the held-out evaluation fold."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


class Sample(NamedTuple):
    examples: DataFrame
    """Distinct rows of ``text`` and ``label``."""
    positive_share: float
    """The share of label 1 among all labelled documents, not only the sampled ones."""


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, per_class: int, prior: float
) -> Sample:
    """Sample at most ``per_class`` documents per label, ordered by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label``; rows with a label other than 0 or 1, or no matching
    document, are ignored. Examples are deduplicated by text and label so that duplicates cannot
    dominate training. ``prior`` is the share of label 1 to assume when there are no labels.
    """
    valid_labels = (
        labels.where("label IN (0, 1)")
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    count, positives = valid_labels.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    sampled_labels = union_all(
        valid_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
    return Sample(materialise(examples), (positives + prior) / (count + 1))


def sample_balanced_batch(
    rng: np.random.Generator, labels: np.ndarray, batch_size: int, positive_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample class-balanced row indices, with weights that restore the true class distribution."""
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    batch_indices = np.concatenate(
        [rng.choice(indices, batch_size // 2) for indices in class_indices]
    )
    weights = np.where(labels[batch_indices] == 1, positive_share, 1 - positive_share)
    return batch_indices, (weights / weights.sum()).astype(np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logit(probability: float) -> float:
    """Convert a probability to log-odds."""
    return float(np.log(probability / (1 - probability)))


def minimise(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[int], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``params`` in place with Adam (Kingma and Ba, 2015), decaying ``rate`` towards 0."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(steps):
        bias_correction = (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        step_size = rate * bias_correction * min(1.0, 2 - 2 * step / steps)
        for param, gradient, m, v in zip(
            params, gradient_fn(step), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
