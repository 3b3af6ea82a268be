"""Parse a page's HTML into an element tree and its text blocks.

The parser makes a single pass with a stack of open elements. Like a browser, it tolerates unclosed
tags, unmatched end tags and truncated pages.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from typing import NamedTuple, Self

from footfall.llm.html_cues import HEADING_TAGS, KINDS, Cues, cues_of, names

# HTML tag names, grouped by how they are rendered and closed.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes"
_VOID_TAGS = names(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = names("audio button canvas datalist object select svg template video")
PROSE_TAGS = HEADING_TAGS | names("blockquote p pre")
_BLOCK_TAGS = PROSE_TAGS | names(
    """address article aside body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr html legend li main menu nav ol search section summary table
    tbody td tfoot th thead tr ul"""
)
_IMPLIED_END_TAGS = {
    "li": names("li"),
    "dd": names("dd dt"),
    "dt": names("dd dt"),
    "td": names("td th"),
    "th": names("td th"),
    "tr": names("td th tr"),
}

_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |({"|".join(_RAW_TEXT_TAGS.split())})(?=[\s/>]){_TAG_REST}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)({_TAG_REST})>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LONG_WORD_CHARS = 9
# Eight digits already exceed the Unicode range, and Python refuses to parse thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A node in the element tree.

    ``block`` is the nearest block-level element, either this one or an ancestor. ``owner`` is the
    same element, or an inline ad within it, which forms its own text block. Any other hinted
    inline element is a ``marker``, which owns a paragraph only if it contains all of its text.
    """

    name: str
    cues: Cues
    parent: Self | None = field(default=None, repr=False)
    block: Self = field(init=False, repr=False)
    owner: Self = field(init=False, repr=False)
    marker: Self | None = field(default=None, repr=False)
    depth: int = 0
    in_hidden: bool = False
    in_link: bool = False
    in_article: bool = False
    in_named_article: bool = False

    # Subtree statistics, covering the blocks from ``first`` to ``last``.
    first: int = 0
    last: int = -1
    words: int = 0
    link_words: float = 0
    holds_title: bool = False
    holds_main: bool = False

    # Populated by ``html_features``.
    box: Self = field(init=False, repr=False)
    mass: float = 0
    share: float = 1
    trust: float = 0
    flows: bool = False
    is_prose: bool = False
    is_record: bool = False
    in_record: bool = False
    holds_records: bool = False
    hints: tuple[float, ...] = (0,) * len(KINDS)

    def __post_init__(self) -> None:
        self.block = self.owner = self
        if parent := self.parent:
            self.depth, self.holds_main = parent.depth + 1, self.name == "main"
            self.in_hidden = (
                parent.in_hidden or self.cues.is_hidden or self.name in _IGNORED_TAGS
            )
            self.in_link = parent.in_link or self.cues.is_link
            self.in_article = parent.in_article or self.cues.is_article
            self.in_named_article = parent.in_named_article or self.cues.names_article
            if self.name not in _BLOCK_TAGS:
                self.block = parent.block
                self.owner = self if self.cues.is_advert else parent.owner
                is_marker = not self.cues.is_faint and self.block.name != "pre"
                self.marker = parent.marker or (self if is_marker else None)

    @property
    def n_blocks(self) -> int:
        return self.last - self.first + 1


class Block(NamedTuple):
    """A text block covering all or part of a ``paragraph``.

    Partial blocks keep their leading and trailing spaces. ``steps`` is the tree distance from the
    previous block. ``sibling`` is the index of the most recent block with the same parent and hint
    kind, or -1.
    """

    text: str
    element: Element
    n_words: int
    link_share: float
    paragraph: int
    paragraph_words: int
    steps: int
    sibling: int


class Page:
    """The visible text of a page, with character references decoded and whitespace collapsed."""

    def __init__(self, html: str | None):
        self.blocks: list[Block] = []
        self.elements = [Element("", Cues())]
        self._top = self.elements[0]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._last_child: dict[tuple, int] = {}
        self._last_depth = self._shared_depth = 0

        leading_text, *rest = _MARKUP.split(
            (html or "").removeprefix("\N{BYTE ORDER MARK}")
        )
        self._add_text(leading_text)
        for is_end_tag, name, attributes, text in zip(
            rest[1::5], rest[2::5], rest[3::5], rest[4::5]
        ):
            if is_end_tag:
                self._close(name.lower())
            elif name:
                self._open(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_paragraph()
        for child in reversed(self.elements[1:]):
            if child.n_blocks:
                _accumulate_block_stats(
                    child.parent, child.first, child.last, child.words, child.link_words
                )
                child.parent.holds_title |= child.holds_title
                child.parent.holds_main |= child.holds_main

    def _add_text(self, text: str) -> None:
        if not self._top.in_hidden:
            self._pieces.append(
                (unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)), self._top)
            )

    def _open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_paragraph()
            implied_end_tags = _IMPLIED_END_TAGS.get(name, ())
            while (
                block_tag := self._top.block.name
            ) == "p" or block_tag in implied_end_tags:
                self._close(block_tag)
        elif name == "br":
            self._add_text(" ")
        if name not in _VOID_TAGS and not (
            name in _IGNORED_TAGS and attributes.endswith("/")
        ):
            self._n_open[name] += 1
            in_heading = (
                name if name in _BLOCK_TAGS else self._top.block.name
            ) in HEADING_TAGS
            self._top = Element(name, cues_of(name, attributes, in_heading), self._top)
            self.elements.append(self._top)

    def _close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_paragraph()
        closed_tag = None
        while self._n_open[name] and closed_tag != name:
            if (
                name not in _BLOCK_TAGS
                and name not in _IGNORED_TAGS
                and self._top.name in _BLOCK_TAGS
            ):
                break
            closed_tag, self._top = self._top.name, self._top.parent
            self._n_open[closed_tag] -= 1
        self._shared_depth = min(self._shared_depth, self._top.depth)

    def _end_paragraph(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        parts, pending_space = [], ""
        for owner, group in groupby(fragments, lambda fragment: fragment[1].owner):
            group = list(group)
            raw = pending_space + "".join([text for text, _ in group])
            pending_space = "" if (words := raw.split()) else raw
            if words:
                text = " ".join(words)
                # Estimate the word count from characters for languages written without spaces.
                word_count = max(
                    len(words), (len(text) - len(words) + 1) // _LONG_WORD_CHARS
                )
                padded = " " * raw[0].isspace() + text + " " * raw[-1].isspace()
                parts.append(
                    (
                        padded,
                        _common_marker(group) or owner,
                        word_count,
                        _link_density(group),
                    )
                )
        paragraph = len(self.blocks)
        paragraph_words = sum([count for _, _, count, _ in parts])
        for part in parts:
            self._add_block(*part, paragraph, paragraph_words)

    def _add_block(
        self,
        text: str,
        owner: Element,
        n_words: int,
        link_density: float,
        *paragraph_fields: int,
    ) -> None:
        index, depth = len(self.blocks), owner.block.depth
        distance = self._last_depth + depth - 2 * min(self._shared_depth, depth)
        sibling_key = (owner.parent, owner.cues.kind)
        sibling, self._last_child[sibling_key] = (
            self._last_child.get(sibling_key, -1),
            index,
        )
        self._last_depth = self._shared_depth = depth
        self.blocks.append(
            Block(
                text, owner, n_words, link_density, *paragraph_fields, distance, sibling
            )
        )
        _accumulate_block_stats(owner, index, index, n_words, n_words * link_density)
        owner.holds_title |= owner.name == "h1"


def _common_marker(fragments: list[tuple[str, Element]]) -> Element | None:
    markers = {element.marker for text, element in fragments if text.strip()}
    return markers.pop() if len(markers) == 1 else None


def _link_density(fragments: list[tuple[str, Element]]) -> float:
    link_chars = sum(
        [len(text.strip()) for text, element in fragments if element.in_link]
    )
    return link_chars and link_chars / sum([len(text.strip()) for text, _ in fragments])


def _accumulate_block_stats(
    element: Element, first: int, last: int, words: int, link_words: float
) -> None:
    element.first = min(element.first, first) if element.words else first
    element.last = max(element.last, last)
    element.words += words
    element.link_words += link_words
