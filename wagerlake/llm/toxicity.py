"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

A text's logit is the sum of a bias, a linear weight per term, and the dot product of the latent
factors for each pair of terms. Pairwise interactions let an insult score higher alongside the
mention of a group, even if neither is toxic alone. Counts are not normalised by text length, so a
few abusive words are not diluted by many harmless ones.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.core.scratch import materialise
from wagerlake.llm.batches import (
    NOT_ALPHANUMERIC,
    Words,
    to_utf8_buffer,
    mix64,
    split_text_batch,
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

# Word prefixes of these byte lengths are also terms, so the model generalises across inflections.
STEM_BYTES = (4, 6)
# Cap on term frequency per text; further occurrences add no evidence.
MAX_TERM_COUNT = 3

# Latin-1, general and CJK punctuation and spaces, treated as delimiters like ASCII punctuation.
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Occurrences within one text are not independent, so this many count as one observation.
_BURSTINESS = 1.5
# A term explains the toxic examples containing it if they have at least this share of its count.
_EXPLAINING_SHARE = 0.9
_SEARCH_PASSES = 3

# Regularisation strengths, relative to the log loss summed over all examples. The lasso applies to
# the weights of terms selected only for frequency, and to the norm of each term's factors (group
# lasso), which suppresses its interactions unless they explain something the linear weights cannot.
_LASSO, _RIDGE = 3.0, 0.02
_BATCH_TEXTS = 256


class FactorizationMachine(NamedTuple):
    """A vocabulary of term hashes, with their scaling factors and the learned parameters."""

    terms: np.ndarray
    scales: np.ndarray
    """Scaling factors based on inverse document frequency, capped at 1."""
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute logits from a matrix with one row of scaled term counts per text."""
        squared_norms = (self.factors**2).sum(axis=1)
        interactions = ((features @ self.factors) ** 2).sum(
            axis=1
        ) - features**2 @ squared_norms
        return self.bias + features @ self.weights + interactions / 2

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        features = _term_counts(texts, self.terms) * self.scales
        return sigmoid(self.logits(features).astype(np.float64))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash for every occurrence of a word or stem."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    words = Words.split(normalised, NOT_ALPHANUMERIC)
    word_to_text, _ = ragged_indices(words.counts)
    text_indices = [word_to_text]
    hashes = [words.hashes()]
    for stem_length in STEM_BYTES:
        long_word_indices = np.flatnonzero(words.ends - words.starts > stem_length)
        text_indices.append(word_to_text[long_word_indices])
        hashes.append(mix64(words.hashes(long_word_indices, max_bytes=stem_length)))
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _term_counts(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Build the document-term matrix, with counts capped at ``MAX_TERM_COUNT``."""
    text_indices, hashes = _extract_terms(texts)
    term_indices = (
        pc.index_in(hashes, value_set=pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    flat_indices = (text_indices * len(vocabulary) + term_indices)[term_indices >= 0]
    counts = np.bincount(flat_indices, minlength=len(texts) * len(vocabulary))
    return (
        np.minimum(counts, MAX_TERM_COUNT)
        .astype(np.uint8)
        .reshape(len(texts), len(vocabulary))
    )


def _compute_partial_term_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency and capped counts (total and toxic) per chunk."""
    for batch in batches:
        for label in (0, 1):
            for texts in split_text_batch(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                occurrences = pa.table(_extract_terms(texts), names=["text", "term"])
                by_text_and_term = occurrences.group_by(
                    ["text", "term"], use_threads=False
                )
                _, term, count = by_text_and_term.aggregate([([], "count_all")]).columns
                capped = pa.table(
                    {"term": term, "n": pc.min_element_wise(count, MAX_TERM_COUNT)}
                )
                by_term = capped.group_by("term", use_threads=False)
                term, doc_freq, term_freq = by_term.aggregate(
                    [("n", "count"), ("n", "sum")]
                ).columns
                columns = [term, doc_freq, term_freq, pc.multiply(term_freq, label)]
                yield from pa.table(
                    columns, ["term", "holders", "seen", "toxic"]
                ).to_batches()


def _aggregate_term_stats(examples: DataFrame, *existing_stats: DataFrame) -> DataFrame:
    """Aggregate and materialise per-term totals over the examples and any ``existing_stats``."""
    schema = "term bigint, holders bigint, seen bigint, toxic bigint"
    partial_stats = union_all(
        [examples.mapInArrow(_compute_partial_term_stats, schema), *existing_stats]
    )
    totals = partial_stats.groupBy("term").sum("holders", "seen", "toxic")
    return materialise(totals.toDF(*partial_stats.columns))


def _entropy(positives: Column, count: Column) -> Column:
    """Return the total log loss of predicting the mean of ``count`` binary labels."""
    x_log_x = [
        F.when(n > 0, n * F.log(n)).otherwise(0.0)
        for n in (count, positives, count - positives)
    ]
    return x_log_x[0] - x_log_x[1] - x_log_x[2]


def _select_discriminative_terms(
    term_stats: DataFrame, clean_count: int, toxic_count: int, limit: int
) -> list[Row]:
    """Select the top terms whose log-likelihood ratio exceeds the maximum expected by chance.

    Each clean or toxic example counts as ``MAX_TERM_COUNT`` trials in which a term can occur.
    """
    trials = MAX_TERM_COUNT * (clean_count + toxic_count)
    toxic_trials = MAX_TERM_COUNT * toxic_count
    gain = (
        _entropy(F.lit(toxic_trials), F.lit(trials))
        - _entropy(F.col("toxic"), F.col("seen"))
        - _entropy(toxic_trials - F.col("toxic"), trials - F.col("seen"))
    )
    threshold = _BURSTINESS * math.log(term_stats.count() + 1)
    return term_stats.where(gain > threshold).orderBy(gain.desc(), "term").take(limit)


def _drop_examples_with_terms(examples: DataFrame, terms: np.ndarray) -> DataFrame:
    has_any_term = text_udf(
        lambda texts: pa.array(_term_counts(texts, terms).any(axis=1)), "boolean"
    )
    return materialise(examples.where(~has_any_term("text")))


def _build_vocabulary(
    examples: DataFrame, telling_terms: int, common_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary and a mask of its discriminative terms.

    The remaining terms are frequent ones that may matter in interactions. Frequent abuse masks
    rare abuse, such as that in an under-represented language, so selection is repeated without
    the toxic examples already explained by the selected terms.
    """
    clean, remaining_toxic = (
        examples.where(F.col("label") == label) for label in (0, 1)
    )
    clean_count = clean.count()
    clean_stats = _aggregate_term_stats(clean)
    discriminative, frequent = [], []
    for passes_left in reversed(range(_SEARCH_PASSES)):
        term_stats = _aggregate_term_stats(remaining_toxic, clean_stats).where(
            "holders > 1"
        )
        frequent = frequent or term_stats.orderBy(F.desc("holders"), "term").take(
            common_terms
        )
        selected = _select_discriminative_terms(
            term_stats,
            clean_count,
            remaining_toxic.count(),
            telling_terms - len(discriminative),
        )
        discriminative += [row.term for row in selected]
        toxic_terms = [
            row.term for row in selected if row.toxic >= _EXPLAINING_SHARE * row.seen
        ]
        if not (toxic_terms and passes_left):
            break
        remaining_toxic = _drop_examples_with_terms(
            remaining_toxic, np.array(toxic_terms, np.int64)
        )
    vocabulary = np.unique(
        np.array(discriminative + [row.term for row in frequent], np.int64)
    )
    return vocabulary, np.isin(vocabulary, np.array(discriminative, np.int64))


def _collect_counts(
    examples: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect term counts and labels to the driver, sorted by value for a deterministic order."""

    def encode_counts(texts: pa.Array) -> pa.Array:
        return pa.array(map(bytes, _term_counts(texts, terms)), pa.binary())

    table = examples.select(
        "label", text_udf(encode_counts, "binary")("text").alias("counts")
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("counts", "ascending")])
    counts, _ = to_utf8_buffer(table["counts"].combine_chunks())
    return counts.reshape(len(table), len(terms)), table["label"].to_numpy()


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 8000,
    telling_terms: int = 2048,
    common_terms: int = 128,
    rank: int = 8,
    steps: int = 800,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit the model to ``docs`` (doc_id, text) and ``labels`` (doc_id, label; 1 is toxic).

    Training uses at most ``examples_per_class`` full texts per label. Term counting and vocabulary
    selection run in Spark; the driver collects one byte per example and vocabulary term. With no
    training examples, every text scores 0.1.
    """
    sample = sample_labelled_docs(docs, labels, examples_per_class, prior=0.1)
    terms, is_discriminative = _build_vocabulary(
        sample.examples, telling_terms, common_terms
    )
    counts, targets = _collect_counts(sample.examples, terms)
    idf = np.log((len(targets) + 1) / np.count_nonzero(counts, axis=0))
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(
        terms,
        scales=np.minimum(idf / 2, 1).astype(np.float32),
        bias=np.full(1, logit(sample.positive_share), np.float32),
        weights=np.zeros(len(terms), np.float32),
        factors=rng.normal(0, 0.01, (len(terms), rank)).astype(np.float32),
    )

    def compute_gradients(_step: int) -> tuple[np.ndarray, ...]:
        indices, sample_weights = sample_balanced_batch(
            rng, targets, _BATCH_TEXTS, sample.positive_share
        )
        features = counts[indices] * model.scales
        errors = (
            sample_weights * (sigmoid(model.logits(features)) - targets[indices])
        ).astype(np.float32)
        factor_grad = features.T @ (errors[:, None] * (features @ model.factors))
        factor_grad -= (errors @ features**2)[:, None] * model.factors
        factor_norms = np.linalg.norm(model.factors, axis=1, keepdims=True) + 1e-3
        factor_grad += _LASSO * model.factors / factor_norms / len(targets)
        lasso_grad = np.where(is_discriminative, 0, _LASSO * np.sign(model.weights))
        penalty_grad = (lasso_grad + _RIDGE * model.weights) / len(targets)
        return errors.sum(), errors @ features + penalty_grad, factor_grad

    if len(targets):
        minimise(
            (model.bias, model.weights, model.factors),
            compute_gradients,
            steps,
            rate=0.05,
        )
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``toxicity``, the probability that the full ``text`` is toxic, without a shuffle.

    Null or empty text gets the same score as text with no vocabulary terms. Each row is scored
    independently, including duplicates.
    """
    score_udf = text_udf(lambda texts: pa.array(model.probabilities(texts)), "double")
    return docs.withColumn("toxicity", score_udf("text"))
