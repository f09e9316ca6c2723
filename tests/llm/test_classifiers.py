"""Test the quality and toxicity classifiers on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import sample_dir
from wagerlake.llm import queries
from wagerlake.llm.quality_classifier import (
    FILTER_WIDTH,
    ByteNetwork,
    fit_quality_model,
    score_quality,
)
from wagerlake.llm.toxicity import fit_toxicity_model, score_toxicity
from wagerlake.llm.training import is_held_out, sample_labelled_docs

MODELS = [
    pytest.param(fit_quality_model, score_quality, "quality", 0.9, id="quality"),
    pytest.param(fit_toxicity_model, score_toxicity, "toxicity", 0.1, id="toxicity"),
]


def make_text_with_words(seed, *extra_words, count=40):
    words = corpus.words(seed, count) + list(extra_words)
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.mark.parametrize(
    "query, column, rare_label, least_f1",
    [
        (queries.quality_scores, "quality", 0, 0.95),
        (queries.toxicity_scores, "toxic", 1, 0.88),
    ],
)
def test_held_out_f1_meets_threshold(spark, query, column, rare_label, least_f1):
    data_dir = sample_dir("sf0.1")
    scored_df = query(spark, data_dir).where("held_out")
    labelled_pdf = scored_df.join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    predicted = labelled_pdf["predicted"] == rare_label
    actual = labelled_pdf[column] == rare_label
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) >= least_f1
    assert (
        queries.load_training_labels(spark, data_dir, column)
        .where(is_held_out())
        .isEmpty()
    )


def test_group_specific_toxicity_requires_pairwise_interactions(spark):
    # The insults and groups are synthetic. Each insult is toxic for only one group, so no single
    # word is predictive of the label.
    cases = [(insult, group) for insult in (0, 1) for group in (0, 1)] * 300
    texts = [
        make_text_with_words(seed, ("zorf", "quax")[insult], ("vulps", "jynx")[group])
        for seed, (insult, group) in enumerate(cases)
    ]
    is_toxic = np.array([insult == group for insult, group in cases])
    docs = corpus.make_documents(spark, texts)
    labels = corpus.make_labels(spark, map(int, is_toxic[:1000]))

    def compute_accuracy(rank):
        scores = fit_toxicity_model(docs, labels, rank=rank).probabilities(
            pa.array(texts[1000:])
        )
        return np.mean((scores >= 0.5) == is_toxic[1000:])

    assert compute_accuracy(rank=8) > 0.97 and compute_accuracy(rank=0) < 0.65


def test_detects_toxicity_at_end_of_long_text(spark):
    # "zorfling" is a synthetic insult.
    texts = [
        make_text_with_words(seed, *["zorfling"] * 2 * (seed % 5 == 0))
        for seed in range(500)
    ]
    labels = corpus.make_labels(spark, [int(seed % 5 == 0) for seed in range(500)])
    model = fit_toxicity_model(corpus.make_documents(spark, texts), labels)
    long_text = corpus.prose(999, 100_000)
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, f"{long_text} “Zorfling”, ZORFLING!"])
    )
    assert clean_score < 0.5 < toxic_score


def test_learns_rare_toxic_terms_alongside_frequent_terms(spark):
    # Both insults are synthetic.
    insults = [["zorfling"] * 2] * 100 + [["quaxhead"] * 2] * 3 + [[]] * 400
    texts = [make_text_with_words(seed, *words) for seed, words in enumerate(insults)]
    labels = corpus.make_labels(spark, [int(bool(words)) for words in insults])
    model = fit_toxicity_model(corpus.make_documents(spark, texts), labels)
    rare_toxic_texts = [
        make_text_with_words(seed, "quaxhead", "quaxhead") for seed in range(1000, 1050)
    ]
    clean_texts = [make_text_with_words(seed) for seed in range(1000, 1200)]
    assert (model.probabilities(pa.array(rare_toxic_texts)) > 0.5).all()
    assert (model.probabilities(pa.array(clean_texts)) < 0.5).all()


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (FILTER_WIDTH, 256, 3), (3, 4), (4,), (8,), (1,)
    network = ByteNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = pa.array([corpus.prose(1, 80), "", corpus.prose(2, 5)])
    labels = np.array([1, 0, 1])
    weights = np.array([0.5, 0.3, 0.2])

    def compute_loss(network):
        return -weights @ np.log(np.abs(1 - labels - network.probabilities(texts)))

    for name, gradient in network.gradients(texts, labels, weights)._asdict().items():
        delta = rng.normal(0, 1e-7, getattr(network, name).shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            np.sum(gradient * delta), rel=1e-3
        )


@pytest.mark.parametrize("length", [4, 127, 128, 129, 249, 1000])
def test_chunking_covers_every_byte_ngram(length):
    filters = np.zeros((FILTER_WIDTH, 256, 1))
    filters[:, ord("!")] = 1
    detector = ByteNetwork(
        filters, np.full((1, 1), 9.0), np.full(1, -31.5), np.array([9, 0]), 0
    )
    texts = [
        "." * offset + "!!!!" + "." * (length - 4 - offset)
        for offset in range(length - 3)
    ]
    assert (detector.probabilities(pa.array(texts)) > 0.9).all()
    assert (detector.probabilities(pa.array(["." * length + "!!", "!!"])) < 0.1).all()


@pytest.mark.parametrize("fit, score, column, prior", MODELS)
def test_scores_edge_case_rows_and_fits_deterministically(
    spark, fit, score, column, prior
):
    texts = [
        None,
        "",
        "😀",
        "x" * 300_000,
        *(corpus.prose(seed % 20) for seed in range(30)),
    ]
    docs = corpus.make_documents(spark, texts)
    labels = corpus.make_labels(spark, [1, None, 7, None, *[0, 1] * 20])
    model = fit(docs, labels, steps=20)
    refitted_model = fit(
        docs.union(docs).repartition(5), labels.union(labels), steps=20
    )
    assert all(np.array_equal(*pair) for pair in zip(model, refitted_model))

    rows = (
        score(corpus.with_conflicting_columns(docs, column), model)
        .orderBy("doc_id")
        .collect()
    )
    corpus.assert_preserves_conflicting_columns(rows)
    assert len(rows) == len(texts) and all(0 <= row[column] <= 1 for row in rows)
    assert rows[0][column] == pytest.approx(rows[1][column], rel=1e-5)


@pytest.mark.parametrize("fit, score, column, prior", MODELS)
def test_empty_training_set_falls_back_to_prior(spark, fit, score, column, prior):
    empty_df = corpus.make_documents(spark, [])
    model = fit(empty_df, corpus.make_labels(spark, []))
    assert score(empty_df, model).collect() == []
    assert score(corpus.make_documents(spark, ["any"]), model).first()[
        column
    ] == pytest.approx(prior)


def test_sampling_caps_each_class_and_reports_population_class_share(spark):
    docs = corpus.make_documents(spark, [corpus.prose(seed, 5) for seed in range(99)])
    labels = corpus.make_labels(spark, [int(seed < 9) for seed in range(200)])
    sample_df, positive_share = sample_labelled_docs(
        docs, labels, per_class=20, prior=1.0
    )
    assert dict(sample_df.groupBy("label").agg(F.count("*")).collect()) == {0: 20, 1: 9}
    assert positive_share == pytest.approx(0.1)
