"""Parse raw HTML into a tree of block elements whose leaves are blocks of visible text.

Malformed markup is tolerated. As in a browser, end tags may be omitted and unmatched ones are
ignored. Parsing is non-recursive and runs in time linear in the page size.
"""

import html
import re
from collections import Counter
from itertools import zip_longest

TEXT_NODE = "#text"

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
          | (script|style|title|textarea|noscript|iframe|noembed|noframes)(?=[\s/>])
            .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
          | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
          | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML elements grouped by layout role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}


def parse_attributes(markup: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(markup)
    }


def _is_hidden(markup: str) -> bool:
    if "hidden" not in markup and "none" not in markup:
        return False
    attributes = parse_attributes(markup)
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class Page:
    """A page's nodes in document order, stored as parallel lists. Node 0 is the page root."""

    def __init__(self, source: str | None):
        self.parents, self.depths, self.tags, self.attributes = (
            [0],
            [0],
            ["#page"],
            [""],
        )
        self.texts, self.link_chars = [""], [0]
        # Stack of open elements as (tag, node). The node is None within hidden or non-text content.
        self._open: list[tuple[str, int | None]] = [("#page", 0)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_link_chars = self._link_depth = 0

        parts = iter(
            _MARKUP_PATTERN.split((source or "").removeprefix("\N{BYTE ORDER MARK}"))
        )
        for text, _, slash, tag, attributes in zip_longest(*[parts] * 5):
            if text:
                self._text(text)
            if tag and slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        while self._open:
            self._close()

    def _add(
        self, tag: str, attributes: str = "", text: str = "", link_chars: int = 0
    ) -> int:
        _, parent = self._open[-1]
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.tags) - 1

    def _text(self, text: str) -> None:
        if self._open[-1][1] is None:
            return
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._run.append(text)
        if self._link_depth:
            self._run_link_chars += len(text.strip())

    def _end_block(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            self._add(
                TEXT_NODE, text=text, link_chars=min(self._run_link_chars, len(text))
            )
        self._run, self._run_link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self._text(" ")
            return
        is_block = tag in _BLOCK_TAGS or "-" in tag
        if tag in _BLOCK_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        if self._open[-1][1] is None or tag in _NON_TEXT_TAGS or _is_hidden(attributes):
            if is_block or not attributes.endswith("/"):
                self._push(tag, None)
        elif is_block:
            self._end_block()
            self._push(tag, self._add(tag, attributes))
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def _end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag in ("p", "br"):
            self._text(" ")

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        if self._open[-1][1] is not None:
            self._end_block()
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag
