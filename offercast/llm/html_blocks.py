"""Parse an HTML page into leaf blocks: runs of text, each with its path of ancestor elements.

A leaf is a whole line of the page, unless inline elements within the line have a class, id or role.
Each of those becomes a separate leaf, so that an advert can be removed from within a sentence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

# Element categories, following the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math nobr "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
LINE_BREAK_TAGS = frozenset(["br", "hr"])
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "annotation annotation-xml audio button canvas iframe noembed noframes noscript object script "
    "select style svg template textarea title video".split()
)
# Unknown elements are treated as inline inside these tags or mid-line, and as blocks elsewhere.
TEXT_ONLY_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre".split())
# These enclose the whole page, and browsers do not close any elements on their end tags.
PAGE_TAGS = frozenset(["html", "head", "body"])
# Elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# A wrapper has a headline and this fraction of the text, or all text of a page this many lines long.
MIN_WRAPPER_TEXT_FRACTION = 0.3
MIN_WRAPPER_LINES = 5
# Limits on text before the lead article, as a multiple of its length, with and without a headline.
MAX_TEXT_BEFORE_HEADLINE = 5
MAX_TEXT_BEFORE_ARTICLE = 0.5

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
HIDDEN_STYLE_PATTERN = re.compile(r"display:\s*none|visibility:\s*hidden")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element. Ancestor paths are shared through ``parent``, regardless of depth.

    ``names`` holds the class, id and role tokens. ``chars`` and ``chars_before`` count the non-link
    characters inside and before the element. ``is_frame`` marks a wrapper around the page content,
    whose names tend to describe the layout or topic, e.g. "has-sidebar" or "category-legal".
    """

    parent: Element | None
    tag: str
    names: list[str]
    block_tag: str
    has_headline: bool = False
    chars_before: int = 0
    chars: int = 0
    is_frame: bool = False

    @property
    def is_inline(self) -> bool:
        return self.tag != self.block_tag

    def path_after(self, seen: Container[Element]) -> list[Element]:
        """Return the path down to this element, starting below the nearest element in ``seen``."""
        path, element = [], self
        while element and element not in seen:
            path.append(element)
            element = element.parent
        return path[::-1]


class Line(NamedTuple):
    """A line of text, with character references decoded and whitespace collapsed."""

    number: int
    text: str
    link_share: float


class Block(NamedTuple):
    """A leaf of a ``line``, with the nesting levels ``closed`` and ``opened`` since the last leaf."""

    raw_text: str
    element: Element
    line: Line
    closed: int
    opened: int

    @property
    def text(self) -> str:
        return _collapse_whitespace(self.raw_text)


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return the leaf blocks that contain text, in page order.

    Malformed markup is tolerated: unclosed elements end with their parent or the page, and
    unmatched end tags close nothing.
    """
    parser = _BlockParser()
    # Python's parser raises on "<![" and overlong charrefs; browsers read a comment and U+FFFD.
    parser.feed(OVERLONG_CHARREF_PATTERN.sub("&#0;", html.replace("<![", "<!-[")))
    parser.close()
    return parser.blocks


def join_block_text(blocks: Iterable[Block], keep_mask: Iterable[bool]) -> str:
    """Join the selected leaves into lines. Dropped leaves contribute only trailing whitespace."""
    keep_flags = iter(keep_mask)

    def get_retained_text(leaf: Block) -> str:
        return (
            leaf.raw_text
            if next(keep_flags)
            else leaf.raw_text[len(leaf.raw_text.rstrip()) :]
        )

    by_line = groupby(blocks, attrgetter("line.number"))
    lines = (
        _collapse_whitespace("".join(map(get_retained_text, leaves)))
        for _, leaves in by_line
    )
    return "\n".join(filter(None, lines))


class _OpenTag(NamedTuple):
    """An entry on the open tag stack. Inline tags without names reuse the parent's ``element``."""

    tag: str
    element: Element
    depth: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks = []
        self._elements = [Element(None, "", [], "")]
        self._open = [_OpenTag("", self._elements[0], 0)]
        self._depths_of_open = defaultdict(list)
        self._unread = self._lines = self._chars = 0
        self._pieces: list[tuple[Element, list[str]]] = []
        self._in_link, self._link_chars = False, 0
        self._last_depth = self._lowest_depth = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag in LINE_BREAK_TAGS and not self._unread:
            self._end_line()
        if tag in VOID_TAGS or tag in PAGE_TAGS:
            return
        is_custom = not (tag in BLOCK_TAGS or tag in INLINE_TAGS or tag in SKIPPED_TAGS)
        is_block = tag in BLOCK_TAGS or (is_custom and not self._is_within_text())
        if is_block and not self._unread:
            self._end_line()
            while self._block_tag == "p" or self._block_tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_innermost()
        self._unread += tag in SKIPPED_TAGS
        _, element, depth = self._open[-1]
        if not self._unread:
            names = _extract_name_tokens(attrs) + (tag.split("-") if "-" in tag else [])
            if is_block or names:
                block_tag = tag if is_block else element.block_tag
                element = Element(
                    element, tag, names, block_tag, tag == "h1", self._chars
                )
                self._elements.append(element)
            depth += is_block
        self._open.append(_OpenTag(tag, element, depth))
        self._depths_of_open[tag].append(depth)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        depths = self._depths_of_open[tag]
        # An inline end tag never closes a block, even if the tags are misnested.
        if depths and (tag not in INLINE_TAGS or depths[-1] == self._open[-1].depth):
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._unread:
            return
        element = self._open[-1].element
        visible_text = data.strip()
        if visible_text and not (self._pieces and self._pieces[-1][0] is element):
            self._pieces.append((element, []))
        if self._pieces:
            self._pieces[-1][1].append(data)
        self._link_chars += len(visible_text) if self._in_link else 0

    def close(self) -> None:
        super().close()
        self._end_line()
        _mark_wrappers(self._elements, self._lines)

    @property
    def _block_tag(self) -> str:
        return self._open[-1].element.block_tag

    def _is_within_text(self) -> bool:
        in_line_or_formula = self._pieces or self._depths_of_open["math"]
        return bool(in_line_or_formula) or self._block_tag in TEXT_ONLY_TAGS

    def _end_line(self) -> None:
        if not self._pieces:
            return
        leaves = [("".join(parts), element) for element, parts in self._pieces]
        text = _collapse_whitespace("".join(raw_text for raw_text, _ in leaves))
        line = Line(self._lines, text, min(self._link_chars / len(text), 1.0))
        depth = self._open[-1].depth
        min_depth = self._lowest_depth
        depth_changes = self._last_depth - min_depth, depth - min_depth
        for raw_text, element in leaves:
            self.blocks.append(Block(raw_text, element, line, *depth_changes))
            depth_changes = 0, 0
        chars = max(len(text) - self._link_chars, 1)
        element.chars, self._chars = element.chars + chars, self._chars + chars
        self._last_depth = self._lowest_depth = depth
        self._pieces, self._link_chars, self._lines = [], 0, self._lines + 1

    def _close_innermost(self) -> str:
        if self._open[-1].depth > self._open[-2].depth:
            self._end_line()
        tag = self._open.pop().tag
        self._depths_of_open[tag].pop()
        self._unread -= tag in SKIPPED_TAGS
        self._lowest_depth = min(self._lowest_depth, self._open[-1].depth)
        return tag


def _mark_wrappers(elements: list[Element], num_lines: int) -> None:
    """Set ``is_frame`` on elements that wrap the page content.

    A wrapper contains the lead ``<article>``, the whole page, or a headline and much of the text.
    The lead article has little text before it, which distinguishes it from comments and teasers.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline

    def is_lead_candidate(element: Element) -> bool:
        max_ratio = (
            MAX_TEXT_BEFORE_HEADLINE
            if element.has_headline
            else MAX_TEXT_BEFORE_ARTICLE
        )
        return (
            element.tag == "article"
            and element.chars_before < max_ratio * element.chars
        )

    lead = max(
        filter(is_lead_candidate, descendants),
        key=attrgetter("has_headline", "chars"),
        default=None,
    )
    lead_path = set(lead.path_after([root]) if lead else ())
    lead_has_headline = lead is not None and lead.has_headline
    for element in descendants:
        spans_page = element.chars == root.chars and num_lines >= MIN_WRAPPER_LINES
        is_major_section = (
            element.has_headline
            and element.chars >= MIN_WRAPPER_TEXT_FRACTION * root.chars
        )
        element.is_frame = (
            element in lead_path
            or spans_page
            or (is_major_section and not lead_has_headline)
        )


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())


def _extract_name_tokens(attrs: list[tuple[str, str | None]]) -> list[str]:
    tokens = []
    for name, value in attrs:
        if name in ("class", "id", "role"):
            tokens += map(str.lower, NAME_TOKEN_PATTERN.findall(value or ""))
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            tokens.append("hidden")
    return tokens
