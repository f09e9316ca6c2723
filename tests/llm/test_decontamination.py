"""Test the Wu-Manber benchmark search against a brute-force scan of every position."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support import assert_rows_equal
from wagerlake.llm import queries
from wagerlake.llm.batches import NOT_ALPHANUMERIC, Words
from wagerlake.llm.decontamination import find_benchmark_passages
from wagerlake.llm.wu_manber import PatternSet

BENCHMARK_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["n_words", "hit_words", "item_ids"]


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(text, items, window):
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item)) for item_id, item in items if split(item)
    ):
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "window, shard_bytes", [(10, 1 << 20), (10, 150), (4, 1 << 20)]
)
def test_hits_match_brute_force(spark, without_broadcasts, window, shard_bytes):
    rng = random.Random(window)

    def make_text(count):
        return "".join(rng.choice("aAb") + rng.choice(" ,\n_") for _ in range(count))

    items = [(n, make_text(n)) for n in (6, 7, 9, 10, 11, 30)] + [
        (2, "É x"),
        (1, "Rare"),
    ]
    items += [
        items[0],
        (9, make_text(12)),
        (None, make_text(10)),
        (40, None),
        (41, "?!"),
        (100, "rare"),
    ]
    texts = [None, "", "é x", "É X rare", "É", "x", "rarely", *[make_text(20_000)] * 2]
    texts += [make_text(rng.choice([3, 9, 10, 400])) for _ in range(60)]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, texts), "hit_words"
    )
    overlap_df = find_benchmark_passages(
        docs, corpus.table(spark, items, BENCHMARK_SCHEMA), window, shard_bytes
    )
    rows = overlap_df.orderBy("doc_id").collect()
    corpus.assert_preserves_conflicting_columns(rows)
    actual = [tuple(row[name] for name in RESULT_COLUMNS) for row in rows]
    assert actual == [brute_force_matches(text, items, window) for text in texts]


def search(item, text):
    item_words, text_words = (
        Words.split(pa.array([t]), NOT_ALPHANUMERIC) for t in (item, text)
    )
    strings = item_words.strings(np.arange(len(item_words)))
    patterns = PatternSet.build(item_words, strings, np.arange(len(item_words) - 9), 10)
    return sorted(patterns.search(text_words)[0])


def test_search_skips_most_words(monkeypatch):
    hash_counts, original_hashes = [], Words.hashes
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda *args: hash_counts.append(len(args[1])) or original_hashes(*args),
    )
    item = corpus.prose(1, 11)
    assert search(item, f"{corpus.prose(2, 50_000)} {item}") == [50_000, 50_001]
    assert sum(hash_counts) < 22_000


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda _, words: np.zeros(len(words), np.uint64)
    )
    item = corpus.prose(1, 11)
    assert search(item, f"{corpus.prose(2, 300)} {item}") == [300, 301]


def test_handles_empty_tables(spark):
    docs = corpus.make_documents(spark, ["one two"])
    items = corpus.table(spark, [(1, "two")], BENCHMARK_SCHEMA)
    assert_rows_equal(
        find_benchmark_passages(docs, items.limit(0)).select(RESULT_COLUMNS),
        [(2, [], [])],
    )
    assert_rows_equal(find_benchmark_passages(docs.limit(0), items), [])


def test_query_matches_reference_sql(spark):
    corpus.assert_matches_reference_sql(spark, queries.benchmark_overlap)
