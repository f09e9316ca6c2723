"""Test that a mixture tracks its source weights at every point in the schedule."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import assert_rows_equal, sample_dir
from wagerlake.llm import queries
from wagerlake.llm.mixing import mix_sources, compute_tempered_shares

SCHEMA = "doc_id bigint, source string, text string"


def make_docs_by_source(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, "x" * (1 + doc_id % 40))
        for doc_id, source in enumerate(sources)
    ]
    return corpus.table(spark, rows, SCHEMA)


@pytest.mark.parametrize(
    "shares",
    [
        {"a": 50, "b": 30, "c": 20},
        # Sorting by deadline alone would put "a" several blocks ahead of its target here.
        {"a": 12, **dict.fromkeys("bcdefghi", 1)},
        {"a": 37, "b": 23, "c": 11, "d": 5, "e": 2},
    ],
)
def test_each_source_stays_within_one_block_of_target(spark, shares):
    docs = make_docs_by_source(spark, **dict.fromkeys(shares, 200))
    mixture_df = mix_sources(docs, shares, block_size=1, total_size=250, size=F.lit(1))
    rows = mixture_df.orderBy("position").collect()
    assert [row.slot for row in rows] == list(range(250))
    assert len({row.doc_id for row in rows}) == 250
    block_counts = Counter()
    period = sum(shares.values())
    for row in rows:
        assert (
            row.block == block_counts[row.source]
            and row.release <= row.slot < row.deadline
        )
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[s] * period - shares[s] * (row.slot + 1)) < period
            for s in shares
        )


def test_upsamples_small_sources_and_downsamples_large_sources(spark):
    docs = make_docs_by_source(spark, large=100, small=10, tiny=2, unwanted=8)
    shares = {"large": 1, "small": 1, "tiny": 1, "unwanted": 0}
    mixture_df = mix_sources(
        docs, shares, block_size=5, total_size=105, max_epochs=4, size=F.lit(1)
    )
    assert_rows_equal(
        mixture_df.groupBy("source").agg(
            F.count("*"), F.count_distinct("doc_id"), F.max("epoch")
        ),
        [("large", 35, 35, 0), ("small", 35, 10, 3), ("tiny", 8, 2, 3)],
    )


def test_mixture_depends_on_seed_but_not_partitioning(spark, settings):
    docs = make_docs_by_source(spark, a=300, b=60)
    shares = {"a": 2, "b": 1}
    baseline_rows = mix_sources(docs, shares, block_size=100).collect()
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_rows_equal(
        mix_sources(docs.repartition(5), shares, block_size=100), baseline_rows
    )
    assert sorted(
        mix_sources(docs, shares, block_size=100, seed=1).collect()
    ) != sorted(baseline_rows)


def test_edge_case_rows_get_unique_positions(spark):
    rows = [
        (1, None, None),
        (None, None, ""),
        (2, "a", "x"),
        (2, "a", "x"),
        (3, "a", "y" * 10**6),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, SCHEMA), "slot", "Position"
    )
    shares = compute_tempered_shares(docs)
    assert shares == {None: 1, "a": 999}
    mixture_rows = mix_sources(docs, shares, total_size=10**8, max_epochs=1).collect()
    corpus.assert_preserves_conflicting_columns(mixture_rows)
    assert Counter(tuple(row)[:3] for row in mixture_rows) == Counter(rows)
    assert len({row.Position for row in mixture_rows}) == len(rows)


def test_empty_table_produces_empty_mixture(spark):
    docs = make_docs_by_source(spark)
    assert mix_sources(docs, compute_tempered_shares(docs)).isEmpty()


def test_rejects_shares_too_granular_to_broadcast(spark):
    with pytest.raises(ValueError, match="add up"):
        mix_sources(make_docs_by_source(spark, a=1), {"a": 10**6, "b": 1})


def test_query_weights_sources_by_square_root_of_size(spark):
    source_sizes = dict(
        corpus.query_sample_corpus(
            "SELECT source, sum(length(text)) FROM documents GROUP BY 1"
        )
    )
    max_doc_length = corpus.query_sample_corpus(
        "SELECT max(length(text)) FROM documents"
    )[0][0]
    scale_factor = sum(source_sizes.values()) / sum(
        size**0.5 for size in source_sizes.values()
    )
    mixture_df = queries.mixture_schedule(spark, sample_dir())
    sampled_sizes = dict(mixture_df.groupBy("source").sum("n_chars").collect())
    assert sampled_sizes.keys() == source_sizes.keys()
    for source, size in source_sizes.items():
        assert (
            -18_000
            < sampled_sizes[source] - scale_factor * size**0.5
            < 18_000 + max_doc_length
        )
