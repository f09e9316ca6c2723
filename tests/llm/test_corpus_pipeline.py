"""Test that each pipeline stage removes exactly the bad records injected for that stage."""

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support import assert_rows_equal
from wagerlake.core.scratch import materialise

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
NOTICE = "All rights reserved."
QUESTION = corpus.prose(5000, 15)


def write_corpus(spark, output_dir, **tables):
    for name, schema in SCHEMAS.items():
        corpus.table(spark, tables.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    texts = {doc_id: f"{corpus.prose(doc_id, 300)}\n{NOTICE}" for doc_id in range(300)}
    # "zorfling" is a synthetic insult.
    texts |= {
        n: f"zorfling {corpus.prose(n, 300)} zorfling\n{NOTICE}"
        for n in range(300, 360)
    }
    texts |= {400: NOTICE, 401: None, 402: ""}
    texts |= {
        500: texts[1],
        501: f"edited {texts[2]}",
        600: f"{corpus.prose(600)} {QUESTION}",
    }
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents=[
            (n, text, None, f"s{n % 9}", len(text or "")) for n, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id >= 300)) for doc_id in range(100, 350)],
        benchmark=[(1, QUESTION)],
    )


def test_each_stage_removes_expected_documents(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialise(
            stage(spark, corpus.with_conflicting_columns(docs, "toxicity"), planted)
        )
        assert output_df.dtypes == docs.dtypes
        removed_ids[name] = {
            row.doc_id for row in docs.join(output_df, "doc_id", "left_anti").collect()
        }
        docs = output_df
    assert removed_ids == {
        "toxicity": set(range(300, 360)),
        "line_dedup": {400},
        "near_duplicates": {500, 501},
        "decontamination": {600},
    }
    assert_rows_equal(docs.where(docs.text.contains(NOTICE)).select("doc_id"), [(0,)])
    assert docs.where("n_chars != length(text)").isEmpty()

    mixture_rows = corpus_pipeline.mix(spark, docs, planted).collect()
    assert len({row.source for row in mixture_rows}) == 9
    assert_rows_equal(corpus_pipeline.run(spark, planted), mixture_rows)


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
