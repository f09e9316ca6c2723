"""Test HTML parsing, exact tree CRF inference, and main text extraction on held-out pages."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from wagerlake.llm.dom import Page
from wagerlake.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from wagerlake.llm.page_layout import Layout
from wagerlake.llm.tree_crf import Forest, edge_marginals

PAGES_SCHEMA = "page_id bigint, html string"


def make_page(seed, semantic):
    """Return a synthetic page's HTML and main text. Sections are plain divs unless ``semantic``."""
    rng = random.Random(seed)

    def make_text(*lengths):
        return corpus.prose(rng.random(), rng.choice(lengths))

    def wrap_section(tag, inner_html):
        return (
            f"<{tag}>{inner_html}</{tag}>" if semantic else f"<div>{inner_html}</div>"
        )

    title, *paragraphs = (
        make_text(5),
        make_text(80),
        *(make_text(2, 40, 90) for _ in range(rng.randint(1, 5))),
    )
    body = "<div class='advert'>Buy more now</div>".join(
        f"<p>{text}</p>" for text in paragraphs
    )
    comments = "".join(
        f"<div><b>{make_text(2)}</b><p>{make_text(20, 60)}</p></div>" for _ in range(3)
    )
    sections = [
        wrap_section(
            "nav", "".join(f"<li><a href='/'>{make_text(2)}</a>" for _ in range(5))
        ),
        wrap_section("article", f"<h1>{title}</h1>{body}"),
        f"<div id='{'comments' if semantic else 'c'}'>{comments}</div>",
        wrap_section("footer", make_text(8, 20)),
    ]
    return "".join(sections), " ".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, make_page(seed, semantic=True)[0]) for seed in range(80)] + [
        (None, None),
        (0, "x"),
    ]
    return fit_extractor(label_by_markup(corpus.table(spark, rows, PAGES_SCHEMA)))


@pytest.mark.parametrize(
    "source, blocks",
    [
        (None, []),
        ("<p>a\n <B>b</B>c<br>d<p>e", ["a bc d", "e"]),
        ("&lt;p&gt; &amp;amp; &#x1F600; &eacute 1 < 2", ["<p> &amp; 😀 é 1 < 2"]),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
        ("<title>t</title><script>'</p>'</script><style>s</style>a", ["a"]),
        ("<!DOCTYPE html>a<!-- <p> -->b<svg>never closed", ["ab"]),
        ("<div title='a>b' data-x=it's>a</span></div></div>b", ["a", "b"]),
        (
            "a<svg><g><text>x</text><path/></g></svg>b<span hidden><span>x</span>y</span>c",
            ["abc"],
        ),
        ("<div style='display: none'><p>x</div><div class='hidden-xs'>a</div>", ["a"]),
        ("<div>a<button>x</div>b<script>never closed", ["a", "b"]),
        ("<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e", list("abcde")),
    ],
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    assert [text for text in Page(source).texts if text] == blocks


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > <p> <div> </div> <a <svg> <li> <h1> =' x & <!--".split()
        )
    )
)
def test_arbitrary_markup_produces_valid_tree_and_features(fragments):
    layout = Layout(["".join(fragments), None])
    assert (layout.forest.parents <= layout.nodes).all()
    assert layout.features().shape[1] == len(layout.forest)


def test_edge_marginals_match_brute_force():
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(0).normal(0, 2, (7, 3, 3))
    expected = np.zeros((7, 3, 3))
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        if not states[depths == 0].any():
            edges = np.arange(7), states[parents], states
            expected[edges] += np.exp(potentials[edges].sum())
    marginals = edge_marginals(Forest(parents, depths), potentials)
    assert marginals == pytest.approx(expected / expected[0].sum())


@pytest.mark.parametrize("semantic", [True, False])
def test_extracts_held_out_pages_with_or_without_semantic_markup(
    spark, model, semantic
):
    pages = [make_page(seed, semantic) for seed in range(1000, 1100)]
    rows = [(page_id, html) for page_id, (html, _) in enumerate(pages)]
    extracted_df = extract_main_text(
        corpus.table(spark, rows, PAGES_SCHEMA), model
    ).orderBy("page_id")
    assert (
        sum(row.text == text for row, (_, text) in zip(extracted_df.collect(), pages))
        >= 95
    )


def test_handles_edge_case_pages(spark, model):
    paragraphs = [corpus.prose(seed) for seed in range(5000)]
    long_html = f"<article><h1>Title</h1><p>{'<p>'.join(paragraphs)}</article><footer>End</footer>"
    rows = [(1, None), (2, ""), (3, long_html), (3, long_html), (None, "<div>" * 5000)]
    pages = corpus.with_conflicting_columns(
        corpus.table(spark, rows, PAGES_SCHEMA), "text"
    )
    extracted_rows = extract_main_text(pages, model).orderBy("page_id").collect()
    corpus.assert_preserves_conflicting_columns(extracted_rows)
    assert [row.text for row in extracted_rows] == [
        "",
        "",
        "",
        *[" ".join(["Title", *paragraphs])] * 2,
    ]
    assert extract_main_text(pages.limit(0), model).collect() == []


def test_fit_raises_without_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(
            label_by_markup(corpus.table(spark, [(1, "<p>No article")], PAGES_SCHEMA))
        )
