"""Quality metrics match a Python reference, and the likelihood ratio separates junk from prose."""

import random
import re
from collections import Counter

import pytest

from tests.llm import corpus
from tests.support import assert_rows_equal, sample_dir
from wagerlake.llm import queries
from wagerlake.llm.quality_rules import apply_quality_rules, fit_log_ratios
from wagerlake.llm.training import is_held_out

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "A\t",
        "\n",
        "😀| ",
        "\N{NO-BREAK SPACE}",
        "\r\n",
        "\x0b<>",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a a a a a a",
        "a b c d e a b c d e " + corpus.prose(1, 40),
    ]
    texts += [
        "".join(rng.choices(parts[: rng.randint(3, 10)], k=60)) for _ in range(60)
    ]
    texts += [f"{corpus.prose(2, 50_000)}\n" * 2] * 2
    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, texts), "n_words", "kept"
    )
    scored_df = apply_quality_rules(docs, [0] * 16)
    corpus.assert_preserves_conflicting_columns(scored_df.collect())
    assert_rows_equal(scored_df.select(COUNT_COLUMNS), map(brute_force, texts))


def test_log_ratio_rejects_junk_that_passes_base_rules_at_any_length(
    spark, without_broadcasts
):
    good = [corpus.prose(seed) for seed in range(200)] + [corpus.prose(200, 5000)]
    junk = [" | ".join(corpus.words(seed, 12 + 3 * seed)) for seed in range(30)]
    docs = corpus.make_documents(spark, good + junk)
    trusted_df = corpus.table(
        spark, [(n,) for n in [None, 0, 999, *range(100)]], "doc_id bigint"
    )
    scored_df = apply_quality_rules(docs, fit_log_ratios(docs, trusted_df))
    expected = [
        (doc_id, False, doc_id < len(good)) for doc_id in range(len(good + junk))
    ]
    assert_rows_equal(scored_df.select("doc_id", "base_failed", "kept"), expected)


@pytest.mark.parametrize("texts", [[], [corpus.prose(1), None]])
def test_only_base_rules_apply_without_trusted_documents(spark, texts):
    docs = corpus.make_documents(spark, texts)
    scored_df = apply_quality_rules(docs, fit_log_ratios(docs, docs.limit(0)))
    assert_rows_equal(
        scored_df.select("log_ratio", "kept"), [(0.0, bool(text)) for text in texts]
    )


def test_quality_verdicts_match_brute_force_and_held_out_labels(spark):
    verdicts_df = queries.quality_verdicts(spark, sample_dir())
    texts = corpus.query_sample_corpus("SELECT doc_id, text FROM documents")
    expected = [(doc_id, *brute_force(text)) for doc_id, text in texts]
    assert_rows_equal(verdicts_df.select("doc_id", *COUNT_COLUMNS), expected)
    labels = dict(corpus.query_sample_corpus("SELECT doc_id, quality FROM labels"))
    held_out = verdicts_df.where(is_held_out()).where("n_words >= 10").collect()
    label_matches = [
        row.kept == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches) > 0
