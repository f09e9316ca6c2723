"""Markup, text and position features for classifying DOM nodes as content or boilerplate."""

import re
import zlib
from collections.abc import Iterable
from itertools import chain

import numpy as np

from wagerlake.llm.batches import mix64, sizes_to_offsets
from wagerlake.llm.dom import HEADING_TAGS, TEXT_NODE, Page, parse_attributes
from wagerlake.llm.tree_crf import Forest

NUM_FEATURE_BUCKETS = 1 << 14

# Tag names and class, id and role keywords that indicate boilerplate, one category per string.
_BOILERPLATE_KEYWORDS = (
    "header masthead banner logo brand branding hdr",
    "byline author meta tags share sharing social",
    "form newsletter subscribe subscription signup login search contact",
    "nav navbar navigation menu menubar breadcrumb crumb pagination pager toolbar topbar toc skip",
    "aside sidebar side complementary widget related recommended popular trending teaser rail",
    "footer foot ftr contentinfo copyright legal colophon",
    "dialog cookie consent gdpr notice notification alert modal popup overlay disclaimer paywall",
    "ad advert advertisement advertising adslot adbox sponsor sponsored promo promotion",
    "comment reply replies respond response discussion disqus feedback reaction",
)
_BOILERPLATE_CATEGORY_BY_WORD = {
    variant: category
    for category, words in enumerate(_BOILERPLATE_KEYWORDS, start=1)
    for word in words.split()
    for variant in (word, f"{word}s")
}
_COMMENTS_CATEGORY = len(_BOILERPLATE_KEYWORDS)
_CONTENT_WORDS = frozenset(
    "article main content post entry story body text prose".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _hash_word(word: str) -> int:
    return zlib.crc32(word.encode())


def _describe(tag: str, raw_attributes: str) -> tuple[int, int, bool, int]:
    """Return an element's tag hash, boilerplate category, content flag and first-word hash."""
    attributes = parse_attributes(raw_attributes)
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(f"{names} {tag}")]
    category = max(_BOILERPLATE_CATEGORY_BY_WORD.get(word, 0) for word in words)
    is_content = tag != TEXT_NODE and not _CONTENT_WORDS.isdisjoint(words)
    return _hash_word(tag), category, is_content, _hash_word(words[0])


def _log2_bucket(values: np.ndarray, max_bucket: int) -> np.ndarray:
    return np.minimum(np.log2(values + 1), max_bucket).astype(np.int64)


class Layout:
    """The DOM nodes of a batch of pages, with subtree statistics for each node."""

    def __init__(self, html_docs: Iterable[str | None]):
        pages = [Page(html) for html in html_docs]

        def concat(field: str) -> list:
            return list(chain.from_iterable(getattr(page, field) for page in pages))

        sizes = [len(page.tags) for page in pages]
        parents = np.array(concat("parents")) + np.repeat(
            sizes_to_offsets(sizes)[:-1], sizes
        )
        self.forest = forest = Forest(parents, np.array(concat("depths")))
        self.nodes = np.arange(len(forest))
        self.ends = self.nodes + forest.below(np.ones(len(forest))).astype(np.int64)

        elements = list(zip(concat("tags"), concat("attributes")))
        features_by_element = {
            element: _describe(*element) for element in set(elements)
        }
        markup_features = np.array(
            [features_by_element[element] for element in elements]
        ).T
        self.tag, self.furniture_kind, self.named_content, self.name = markup_features

        self.texts = concat("texts")
        self.own_chars = np.array([len(text) for text in self.texts])
        self.own_prose = self.own_chars - np.array(concat("link_chars"))
        self.is_text = self.own_chars > 0
        self.chars, self.prose, self.blocks = map(
            forest.below, (self.own_chars, self.own_prose, self.is_text)
        )
        self.link_density = 1 - self.prose / np.maximum(self.chars, 1)

        # Don't flag wrappers, such as a "with-sidebar" element or a page-wide form, as boilerplate.
        prose_share = self.share_of_page(self.prose)
        has_landmark = forest.below(self.has_tag("h1", "main")) > 0
        is_wrapper = (prose_share > np.where(has_landmark, 0.3, 0.9)) & (
            self.blocks > 3
        )
        is_wrapper &= (self.furniture_kind != _COMMENTS_CATEGORY) | has_landmark
        is_wrapper &= ~self.has_tag("nav", "aside", "footer", "header")
        self.is_furniture = (self.furniture_kind > 0) & ~is_wrapper
        self.in_furniture = forest.above(self.is_furniture)

    def has_tag(self, *tags: str) -> np.ndarray:
        """Return a mask of the nodes whose tag is in ``tags``."""
        return np.isin(self.tag, [_hash_word(tag) for tag in tags])

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Return the value at the root of each node's page."""
        return values[self.forest.roots[self.forest.tree]]

    def share_of_page(self, subtree_sums: np.ndarray) -> np.ndarray:
        """Return each subtree sum as a fraction of its page total."""
        return subtree_sums / np.maximum(self.of_page(subtree_sums), 1)

    def blocks_by_page(self, mask: np.ndarray) -> list[list[str]]:
        """Return the text of the leaves selected by ``mask``, grouped by page in document order."""
        pages = [[] for _ in self.forest.roots]
        leaves = np.flatnonzero(mask & self.is_text)
        for leaf, page in zip(leaves.tolist(), self.forest.tree[leaves].tolist()):
            pages[page].append(self.texts[leaf])
        return pages

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return the first top-scoring node of each node's page (the root if all scores are 0)."""
        return np.lexsort((-scores, self.forest.tree))[self.forest.roots][
            self.forest.tree
        ]

    def _relation(self, anchors: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to its page's anchor node.

        The codes are, in order: anchor is the root, same node, ancestor, before, descendant, after.
        """
        conditions = [
            anchors == self.of_page(self.nodes),
            self.nodes == anchors,
            (self.nodes < anchors) & (anchors < self.ends),
            self.nodes < anchors,
            self.nodes < self.ends[anchors],
        ]
        return np.select(conditions, range(len(conditions)), len(conditions))

    def _anchors(
        self, weighted_prose: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return three heuristic anchors for locating the main content.

        These are the container with the most prose, the headline, and the container of the first
        paragraph after the headline.
        """
        forest = self.forest
        is_container = self.blocks > 1
        is_container[forest.roots] = True
        container = forest.above(np.where(is_container, self.nodes, 0))[forest.parents]
        scores = np.bincount(container, weighted_prose, len(forest))
        densest = self._best(scores + np.bincount(container, scores / 2, len(forest)))
        is_headline = self.has_tag("h1") & (self.nodes < self.ends[densest])
        headline = self._best(np.where(is_headline, self.nodes, 0))
        is_paragraph = self.is_text & ~self.has_tag(*HEADING_TAGS)[forest.parents]
        is_body_text = is_paragraph & ~self.in_furniture & (self.link_density < 0.5)
        lead = self._best((is_body_text & (self.nodes > headline)).astype(np.int64))
        return densest, headline, container[lead]

    def _marking(self, mask: np.ndarray) -> np.ndarray:
        """Encode as three bits whether ``mask`` matches on the page, below a node and above it.

        Matches inside boilerplate are ignored.
        """
        mask = mask & ~self.in_furniture
        contains_match = self.forest.below(mask) > 0
        return (
            4 * self.of_page(contains_match)
            + 2 * contains_match
            + self.forest.above(mask)
        )

    def features(self) -> np.ndarray:
        """Return hashed feature buckets, with a row per feature template and a column per node."""
        forest = self.forest
        weighted_prose = self.own_prose * np.where(self.in_furniture, 0.02, 1)
        densest, headline, lead = map(self._relation, self._anchors(weighted_prose))
        tag = np.where(self.is_text, self.tag[forest.parents] + 1, self.tag)
        link_density_bin = np.digitize(self.link_density, [0.01, 0.25, 0.5, 0.8])
        share = np.digitize(
            self.share_of_page(forest.below(weighted_prose)), [0.02, 0.2, 0.5, 0.9]
        )
        block_count_bin = _log2_bucket(self.blocks, 4) + (self.blocks > 1)
        templates = (
            (self.is_text, self.chars > 0),
            (tag,),
            (self.name,),
            (self.furniture_kind, self.named_content),
            (self.is_furniture, self.in_furniture, self.is_text),
            (self.is_furniture, headline),
            (self.is_text, _log2_bucket(self.chars / np.maximum(self.blocks, 1), 8)),
            (link_density_bin, block_count_bin),
            (link_density_bin, tag),
            (share, self.is_text),
            (densest, block_count_bin > 1),
            (lead, block_count_bin > 1),
            (densest, lead, headline),
            (densest, tag),
            (self._marking(self.has_tag("article")),),
            (self._marking(self.has_tag("main")),),
            (self._marking(self.named_content > 0),),
        )
        buckets = np.empty((len(templates), len(forest)), np.int64)
        for i, template in enumerate(templates):
            hashes = mix64(np.full(1, i, np.uint64))
            for feature in template:
                hashes = mix64(hashes + feature.astype(np.uint64))
            buckets[i] = hashes % NUM_FEATURE_BUCKETS
        return buckets
