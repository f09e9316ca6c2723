"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Each node is classified as an article wrapper, article content or boilerplate. Potentials connect
each node to its parent, so evidence propagates both ways: a two-word paragraph is kept because of
the surrounding article, and fluent prose is dropped because it is in the comments section.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.llm.batches import text_udf
from wagerlake.llm.columns import pack_rows, unpack_rows
from wagerlake.llm.page_layout import NUM_FEATURE_BUCKETS, Layout
from wagerlake.llm.tree_crf import Forest, TreeModel

STATES = WRAPPER, ARTICLE, BOILERPLATE = range(3)

_BATCH_PAGES = 40


def sample_pages(
    pages: DataFrame, max_pages: int, max_page_bytes: int = 200_000
) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages by hash, each at most ``max_page_bytes``.

    Hashes are selected first to avoid shuffling pages that would then be discarded.
    """
    eligible = pages.where(F.octet_length("html").between(1, max_page_bytes))
    hashed = pack_rows(eligible, draw=F.xxhash64("html"))
    sampled_hashes = hashed.select("draw").distinct().orderBy("draw").limit(max_pages)
    sample = hashed.join(F.broadcast(sampled_hashes), "draw").dropDuplicates(["draw"])
    return unpack_rows(sample.orderBy("draw").limit(max_pages))


def _extract_article_blocks(sources: pa.Array) -> pa.Array:
    layout = Layout(sources.to_pylist())
    forest = layout.forest
    is_article = layout.has_tag("article") & ~layout.in_furniture
    in_only_article = forest.above(is_article) & (
        layout.of_page(forest.below(is_article)) == 1
    )
    is_prose = ~layout.in_furniture & (layout.link_density < 0.8)
    is_main = in_only_article & (is_prose | forest.above(layout.has_tag("h1")))
    return pa.array(layout.blocks_by_page(is_main), pa.list_(pa.string()))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return pages with exactly one ``<article>``, adding its text blocks as ``main_blocks``.

    These serve as weak labels for training the model to handle pages without such markup.
    """
    blocks = text_udf(_extract_article_blocks, "array<string>")("html")
    return pages.withColumn("main_blocks", blocks).where("size(main_blocks) > 0")


def _build_training_batch(pages: pa.Table) -> tuple[Forest, np.ndarray, np.ndarray]:
    """Build the forest, features and target states for a batch of labelled pages.

    ``ARTICLE`` is assigned to the smallest element containing all main blocks, and to its
    descendants that contain any.
    """
    layout = Layout(pages["html"].to_pylist())
    forest = layout.forest
    main_blocks = [set(blocks) for blocks in pages["main_blocks"].to_pylist()]
    is_main = np.array(
        [text in main_blocks[page] for text, page in zip(layout.texts, forest.tree)]
    )
    n_main = forest.below(is_main & layout.is_text)
    contains_all = (n_main == layout.of_page(n_main)) & ~layout.is_text
    states = np.select(
        [n_main == 0, forest.below(contains_all) > 1], [BOILERPLATE, WRAPPER], ARTICLE
    )
    states[forest.roots] = WRAPPER
    return forest, layout.features(), states


def fit_extractor(
    labelled: DataFrame,
    max_pages: int = 1200,
    max_page_bytes: int = 200_000,
    steps: int = 300,
) -> TreeModel:
    """Train the extractor on pages with ``html`` and ``main_blocks`` (the text blocks to keep).

    Training uses a sample of up to ``max_pages`` pages of at most ``max_page_bytes`` each.
    Rows with a null in either column are ignored. Raises ``ValueError`` if no pages remain.
    """
    non_null = labelled.select("html", "main_blocks").where("main_blocks IS NOT NULL")
    pages = sample_pages(non_null, max_pages, max_page_bytes).toArrow()
    if not len(pages):
        raise ValueError("There is no labelled page to learn from")
    offsets = range(0, len(pages), _BATCH_PAGES)
    batches = [
        _build_training_batch(pages.slice(offset, _BATCH_PAGES)) for offset in offsets
    ]
    return TreeModel.fit(batches, NUM_FEATURE_BUCKETS, len(STATES), steps)


def extract_main_text(
    pages: DataFrame, model: TreeModel, min_marginal: float = 0.5
) -> DataFrame:
    """Add ``text``: all blocks of ``html`` with an article probability of at least ``min_marginal``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in document order. A null page, or one with no qualifying block, yields an empty string.
    Each row is processed independently, including duplicates, with no shuffle.
    """

    def extract(sources: pa.Array) -> pa.Array:
        layout = Layout(sources.to_pylist())
        marginals = model.edge_marginals(layout.forest, layout.features()).sum(axis=1)
        blocks = layout.blocks_by_page(marginals[:, ARTICLE] >= min_marginal)
        return pa.array(map(" ".join, blocks), pa.string())

    return pages.withColumn("text", text_udf(extract, "string")("html"))
