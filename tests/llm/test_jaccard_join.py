"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from tests.llm import corpus
from tests.support import assert_rows_equal
from wagerlake.llm import jaccard_join, queries
from wagerlake.llm.jaccard_join import drop_near_duplicates, link_similar_documents
from wagerlake.llm.shingle_sets import SimilarityConfig

SCHEMA = "doc_id bigint, text string"


def brute_force_links(rows, similarity):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.words + 1, 1) if words else 0)
        return {tuple(words[start : start + similarity.words]) for start in starts}

    shingles = [extract_shingles(text) for _, text in rows]
    valid_indices = [
        i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[i]
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    ]
    component_ids = [doc_id for doc_id, _ in rows]
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    endpoints = [node for edge in edges for node in edge]
    return [
        (row[0], len(shingles[i]), component_ids[i], endpoints.count(i))
        for i, row in enumerate(rows)
    ]


def make_similarity_texts():
    """Generate edit chains, a large near-duplicate cluster, truncations and shared-prefix texts."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one  two",
        "É",
        "é",
        "la " * 50,
        "la " * 9,
    ]
    for seed in range(12):
        words = corpus.words(seed, rng.choice([8, 30, 120]))
        for _ in range(8):
            words[rng.randrange(len(words))] = rng.choice(
                ["the", "of", f"w{rng.random()}"]
            )
            texts += [" ".join(words[: len(words) - rng.randrange(3)])] * rng.choice(
                [1, 1, 3]
            )
    for i in range(150):
        words = corpus.words(99, 90)
        words[rng.randrange(90)] = rng.choice(["the", f"edit{i}"])
        texts.append(" ".join(words + [f"tail{i}"] * rng.randrange(2)))
    texts += [corpus.prose(77, 80) + " " + corpus.prose(200 + n, n) for n in range(25)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    "similarity, layout",
    [
        (SimilarityConfig(4, 85), {}),
        (SimilarityConfig(5, 80), {"block_bytes": 9000, "tile_weight": 8000}),
        (SimilarityConfig(1, 50), {"tile_weight": 30_000}),
        (SimilarityConfig(2, 100), {"block_bytes": 30_000}),
    ],
)
def test_links_and_components_match_brute_force(
    spark, without_broadcasts, similarity, layout
):
    rows = make_similarity_texts()
    rows += [rows[7], (None, rows[8][1]), (None, "only without an id"), (None, None)]
    result_df = link_similar_documents(
        corpus.table(spark, rows, SCHEMA), similarity, **layout
    )
    assert_rows_equal(result_df, brute_force_links(rows, similarity))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    numbers = [str(number) for number in range(100)]
    prefix = corpus.prose(1, 60_000)
    texts = [" ".join(numbers[:end]) for end in (100, 85)] + [" ".join(numbers[16:])]
    texts += [prefix, f"{prefix} and an end", f"{prefix} {corpus.prose(2, 60_000)}"]
    result_df = link_similar_documents(
        corpus.make_documents(spark, texts), SimilarityConfig(1, 85)
    )
    expected = [(0, 0), (1, 0), (2, 2), (3, 3), (4, 3), (5, 5)]
    assert_rows_equal(result_df.select("doc_id", "component_id"), expected)


def test_large_near_duplicate_cluster_is_compared_in_bounded_groups(spark, monkeypatch):
    original_compare = jaccard_join._meet

    def compare_with_size_check(texts, similarity):
        assert len(texts) < 200 and len(set(texts["group"].to_pylist())) < 10
        return original_compare(texts, similarity)

    monkeypatch.setattr(jaccard_join, "_meet", compare_with_size_check)
    texts = [f"{corpus.prose(3)} end{i}" for i in range(400)]
    result_df = link_similar_documents(
        corpus.make_documents(spark, texts), tile_weight=20_000
    )
    assert_rows_equal(result_df, [(doc_id, 57, 0, 399) for doc_id in range(400)])


def test_keeps_one_document_per_cluster(spark, without_broadcasts):
    text = corpus.prose(1)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, corpus.prose(2)),
        (6, None),
        (7, None),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, [*rows, (None, text)], SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(3,), (5,), (6,), (7,), (None,)]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_table_and_blank_texts(spark, texts):
    result_df = link_similar_documents(corpus.make_documents(spark, texts))
    assert_rows_equal(
        result_df, [(doc_id, 0, doc_id, 0) for doc_id in range(len(texts))]
    )


def test_query_matches_reference_sql(spark):
    corpus.assert_matches_reference_sql(spark, queries.similar_documents)
