"""Test that boilerplate removal agrees with exact distinct site counts."""

from tests.llm import corpus
from tests.support import assert_rows_equal
from wagerlake.llm import queries
from wagerlake.llm.line_dedup import remove_boilerplate_lines

SCHEMA = "doc_id bigint, source string, text string"
ROWS = [
    (1, "a", "menu\nfirst\n\nlocal"),
    (2, "a", "local\n menu\t\r\nmenu"),
    (3, "b", "menu"),
    (3, "b", "menu"),
    (3, "b", "same id\n\nmenu"),
    (4, "c", "\nmenu\n"),
    (5, None, "local\nmenu"),
    (None, "b", "local\nmenu"),
    (6, "c", None),
    (7, "c", ""),
]


def test_removes_lines_reaching_min_sites_from_all_documents(spark, without_broadcasts):
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, ROWS, SCHEMA), "n_lines_removed"
    )
    cleaned_df = remove_boilerplate_lines(docs, min_sites=3)
    assert cleaned_df.columns == docs.columns
    corpus.assert_preserves_conflicting_columns(cleaned_df.collect())
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines_removed"),
        [
            (1, "first\n\nlocal", 1),
            (2, "local", 2),
            (3, "", 1),
            (3, "", 1),
            (3, "same id\n", 1),
            (4, "\n", 1),
            (5, "local", 1),
            (None, "local", 1),
            (6, None, 0),
            (7, "", 0),
        ],
    )


def test_keep_first_retains_line_in_first_document(spark):
    docs = corpus.table(spark, ROWS, SCHEMA)
    cleaned_df = remove_boilerplate_lines(docs, min_sites=3, keep_first=True)
    assert_rows_equal(cleaned_df.where("text LIKE '%menu%'").select("doc_id"), [(1,)])


def test_low_precision_sketch_still_gives_exact_results(spark):
    site_counts = range(5, 600, 5)
    rows = [
        (
            site,
            f"site{site}",
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
        )
        for site in range(600)
    ]
    docs = corpus.table(spark, rows, SCHEMA)
    cleaned_df = remove_boilerplate_lines(docs, min_sites=200, sketch_bits=6)
    cleaned_text = cleaned_df.where("doc_id = 0").first().text
    assert cleaned_text == "\n".join(f"on {n} sites" for n in site_counts if n < 200)


def test_handles_long_text_and_empty_table(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    docs = corpus.table(
        spark, [(1, "a", "\nmenu\n".join(unique_lines)), (2, "b", "menu")], SCHEMA
    )
    cleaned_df = remove_boilerplate_lines(docs, min_sites=2)
    assert_rows_equal(
        cleaned_df, [(1, "a", "\n".join(unique_lines), 49_999), (2, "b", "", 1)]
    )
    assert remove_boilerplate_lines(docs.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark):
    corpus.assert_matches_reference_sql(spark, queries.texts_without_boilerplate)
