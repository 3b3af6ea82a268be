"""Feature extraction for classifying HTML blocks as main content or boilerplate.

Features describe both a block's text and its position in the DOM. Each element has a text score
(``mass``). Paragraphs, lists and sections propagate their full score to the parent, while other
elements, the containers (``box``), propagate only a fraction. The *core* is the element with the
highest text density by this measure, with bonuses for a title and for article markup. The *story*
is the block range from the title to the end of the core, including adjacent elements that continue
the same text. Its *frame* is the smallest element containing both the story's start and the core.

Boilerplate hints from markup decay with distance from a block, and are almost entirely discounted
on elements that wrap the core or much of the page's text. A heading outside the story is *loose*:
its position carries no signal, because it belongs to the content it introduces.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from math import exp, log1p, sqrt

from footfall.llm.html_blocks import PROSE_TAGS, Block, Element, Page
from footfall.llm.html_cues import AMBIGUOUS, HEADING_TAGS, KINDS, names

FEATURES = (
    *(
        "bias",
        "log_words",
        "is_prose",
        "is_title",
        "ends_sentence",
        "in_links",
        "parent_links",
    ),
    *(
        "density",
        "in_core",
        "in_story",
        "after_story",
        "in_frame",
        "in_article",
        "beside_article",
    ),
    *("in_record", "in_link_box", "in_landmark", "in_furniture", "in_ambiguous"),
    "is_loose_heading",
)
_LOOSE_HEADING_FEATURES = tuple(
    name in ("bias", "is_loose_heading") for name in FEATURES
)

_FLOW_TAGS = PROSE_TAGS | names(
    "caption dd dl dt figcaption figure li ol table tbody tfoot thead tr ul"
)
_SUBHEADING_TAGS = names("dt h2 h3 h4 summary")
# Matches a year, a time of day, or the trailing colon after a speaker's name.
_BYLINE_PATTERN = re.compile(r"\d{4}|\d:\d\d|: ?$")
_LONG_BLOCK_WORDS = 100
_SHORT_BLOCK_WORDS = 8
_TITLE_LOOKBACK_BLOCKS = 6
_WHOLE_PAGE_RATIO = 0.98
# Minimum text score of a continuation element, as a fraction of the core's score.
_CONTINUATION_MASS_RATIO = 0.15
# Fraction of the score propagated by a container and by a record (a repeated item, e.g. a comment).
_BOX_PASSES, _RECORD_PASSES = 0.35, 0.1
# Hint decay factor per DOM level, and the floor at which decay stops.
_FADING, _MOST_FADED = 0.95, 0.75


def extract_features(page: Page) -> list[tuple[float, ...]]:
    """Return one feature vector per block, in ``FEATURES`` order."""
    elements = [element for element in page.elements if element.n_blocks]
    if not elements:
        return []
    _score_elements(page, elements)
    core = _find_densest_element(page, elements)
    ancestors = list(_self_and_ancestors(core))
    ancestor_set = set(ancestors)
    articles = [element for element in ancestors if element.cues.is_article]
    article = max(articles, key=lambda element: element.name == "article", default=None)
    _inherit_hints(elements, core, _find_wrappers(page, core, ancestor_set))

    continuations = _find_continuations(page, elements, ancestors)
    body_bounds = [
        *_body_text_range(page, core),
        *(i for e in continuations for i in (e.first, e.last)),
    ]
    title_idx = _find_title(page, min(core.first, min(body_bounds)), core.last)
    first = min(body_bounds if title_idx is None else [*body_bounds, title_idx])
    last = max(body_bounds)
    frame = next(element for element in ancestors if element.first <= first)
    frame_end = max(frame.last, last) if frame.share < 1 else last
    article_range = range(0)
    if article is not None:
        article_range = range(
            min(article.first, min(body_bounds)), max(article.last, last) + 1
        )

    def extract_block_features(i: int, block: Block) -> tuple[float, ...]:
        element = block.element
        in_story = first <= i <= last
        if not in_story and i + 1 != title_idx and _introduces_more(i, block):
            return _LOOSE_HEADING_FEATURES
        parent = element.parent or element
        container = element.box
        content_weight = 1 - max(element.hints)
        return (
            1,
            log1p(min(block.paragraph_words, _LONG_BLOCK_WORDS)),
            element.block.name in PROSE_TAGS,
            i == title_idx,
            block.text.rstrip().endswith((".", "!", "?", "。")),
            block.link_share,
            (
                0
                if parent in ancestor_set or parent.n_blocks == 1
                else parent.link_words / parent.words
            ),
            min(container.mass / core.mass, 1) * content_weight if core.mass else 0,
            container is core.box and core.first <= i <= core.last,
            in_story and core.mass > 0,
            i > last,
            first <= i <= frame_end,
            (i in article_range) * content_weight,
            article is not None
            and not min(article_range.start, first) <= i < article_range.stop,
            element.in_record and not in_story,
            not (in_story or container in ancestor_set)
            and container.link_words > container.words / 2,
            *element.hints,
            False,
        )

    return [extract_block_features(i, block) for i, block in enumerate(page.blocks)]


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _score_elements(page: Page, elements: list[Element]) -> None:
    """Classify elements, set their hint confidence and propagate text scores bottom-up."""
    sibling_counts = Counter(
        (e.parent, e.name, e.cues.style) for e in elements if not e.holds_title
    )
    has_article = any(e.holds_title and e.cues.is_article for e in elements)
    for block in page.blocks:
        words = block.n_words * (1 - block.link_share)
        block.element.mass += words * words / (words + _SHORT_BLOCK_WORDS)
    for element in reversed(elements[1:]):
        cues, parent = element.cues, element.parent
        n_similar = (
            0
            if element.holds_title
            else sibling_counts[parent, element.name, cues.style]
        )
        is_repeated = n_similar > (
            1 if cues.style or element.name in ("article", "li") else 2
        )
        is_section = _classify_element(element, page, is_repeated)
        element.share = element.words / elements[0].words
        is_article_content = (
            cues.is_faint and element.is_prose and parent.in_named_article
        )
        if (
            cues.kind is not None
            and not (is_section and cues.is_topical)
            and not is_article_content
        ):
            element.trust = _hint_confidence(element, has_article)
        propagation_rate = (
            1 if element.flows else _RECORD_PASSES if element.is_record else _BOX_PASSES
        )
        parent.mass += element.mass * propagation_rate * _content_weight(element)
        parent.holds_records |= element.is_record or element.holds_records


def _classify_element(element: Element, page: Page, is_repeated: bool) -> bool:
    """Set ``is_prose``, ``is_record`` and ``flows``; return whether this is a content section."""
    name = element.name
    is_bare = element.cues.is_bare
    in_article = element.parent.in_article
    first = page.blocks[element.first]
    last = page.blocks[element.last]
    has_heading = _is_heading(first) and (in_article or not _is_record_heading(first))
    is_running_text = (
        element.link_words < element.words / 4 and not element.holds_records
    )
    section_signals = (
        has_heading,
        has_heading and is_repeated,
        name == "section",
        in_article,
    )
    is_section = is_running_text and sum(section_signals) > 1
    element.is_prose = is_running_text and last.element.block.name in PROSE_TAGS

    is_container = name not in _FLOW_TAGS or (
        name == "li" and first.element is not element
    )
    is_listing_item = is_repeated and is_container and element.n_blocks > 1
    element.is_record = (
        is_listing_item and not is_section and _has_byline(first, last, in_article)
    )
    element.flows = not element.is_record and (
        is_section
        or name in _FLOW_TAGS
        or element is not element.block
        or (element.n_blocks == 1 and (is_bare or name in ("td", "th")))
        or (is_repeated and is_running_text and not is_bare)
    )
    return is_section


def _is_heading(block: Block) -> bool:
    """Return whether the block is a subheading or a short question that acts as one."""
    is_question = block.n_words <= _SHORT_BLOCK_WORDS and block.text.endswith(
        ("?", "? ")
    )
    return is_question or block.element.block.name in _SUBHEADING_TAGS


def _is_record_heading(heading: Block) -> bool:
    """Return whether the heading starts a teaser (mostly link text) or a comment (a dated h4)."""
    is_dated = heading.element.block.name == "h4" and _BYLINE_PATTERN.search(
        heading.text
    )
    return heading.link_share >= 0.5 or bool(is_dated)


def _has_byline(first: Block, last: Block, in_article: bool) -> bool:
    """Check for a byline. Plain short paragraphs in an article count as step or item labels."""

    def is_byline(block: Block) -> bool:
        is_plain = block.element.name == "p" and block.element.cues.is_bare
        return (
            not is_plain
            or block.link_share > 0
            or bool(_BYLINE_PATTERN.search(block.text))
        )

    short_blocks = [
        block for block in (first, last) if block.paragraph_words <= _SHORT_BLOCK_WORDS
    ]
    return any(map(is_byline, short_blocks)) if in_article else bool(short_blocks)


def _introduces_more(block_idx: int, block: Block) -> bool:
    heading = block.element.block
    if (
        heading.name not in HEADING_TAGS
        or heading.name == "h1"
        or any(block.element.hints)
    ):
        return False
    return heading.parent.last > block_idx


def _find_continuations(
    page: Page, elements: list[Element], ancestors: list[Element]
) -> list[Element]:
    """Return the siblings of the core, or of its wrappers, that continue the core's text."""
    core, continuations = ancestors[0], []
    for current in ancestors[:3]:
        siblings = [element for element in elements if element.parent is current.parent]
        position = siblings.index(current)
        if not current.holds_title:
            continuations += _continuing_neighbours(
                page, core, current, reversed(siblings[:position])
            )
        continuations += _continuing_neighbours(
            page, core, current, siblings[position + 1 :]
        )
        if current.cues.is_article or current.holds_main:
            break
    return continuations


def _continuing_neighbours(
    page: Page, core: Element, current: Element, siblings: Iterable[Element]
) -> Iterator[Element]:
    """Yield prose siblings with the same markup as ``current``, or separated from it only by an ad.

    An explicitly marked article with its own title is considered complete. An article made up of
    records, such as a transcript, continues across those records.
    """
    if current.cues.is_article and current.holds_title:
        return
    after_advert = False
    has_content_markup = current.cues.is_article or current.holds_main
    for sibling in siblings:
        if sibling.trust or sibling.name == "figure":
            after_advert = sibling.cues.is_advert
            continue
        later = max(current, sibling, key=lambda element: element.first)
        starts_with_paragraph = page.blocks[later.first].element.block.name == "p"
        same_markup = (sibling.name, sibling.cues.style) == (
            current.name,
            current.cues.style,
        )
        if sibling.is_record:
            is_continuation = (
                same_markup and current.is_record and current.parent.in_article
            )
        elif (
            not sibling.is_prose or sibling.mass < _CONTINUATION_MASS_RATIO * core.mass
        ):
            is_continuation = False
        elif starts_with_paragraph:
            is_body = sibling.cues.style and (
                sibling.cues.names_article or sibling.n_blocks > 1
            )
            is_continuation = (same_markup and is_body) or (
                after_advert and not has_content_markup
            )
        else:
            is_continuation = same_markup and sibling.name in ("article", "section")
        if later.holds_title or not is_continuation:
            return
        yield sibling
        current, after_advert = sibling, False


def _hint_confidence(element: Element, has_article: bool) -> float:
    """Return a confidence in [0, 1]; 1 requires a clear hint that cannot wrap the article."""
    if element.cues.is_header and element.parent.in_named_article:
        return 0
    if element.name == "footer" and element.parent.name in ("blockquote", "figure"):
        return 0
    size_penalty = 0.6 * element.share * (element.holds_title or not has_article)
    confidence = 1 if element.cues.is_plain else 0.99 - size_penalty
    is_whole_page = element.share > _WHOLE_PAGE_RATIO and element.n_blocks > 1
    return (
        confidence / 4
        if element.holds_title or element.holds_main or is_whole_page
        else confidence
    )


def _content_weight(element: Element) -> float:
    return 1 - element.trust * (0.6 if element.cues.kind == AMBIGUOUS else 0.95)


def _find_densest_element(page: Page, elements: list[Element]) -> Element:
    """Assign containers top-down and return the best-scoring element, the innermost on a tie."""
    weights = {None: 1.0}
    for element in elements:
        is_container = element.parent is None or not element.flows or element.trust
        element.box = element if is_container else element.parent.box
        weights[element] = (
            weights[element.parent] * _content_weight(element) / (1 + element.is_record)
        )

    # Boost containers whose own text starts with, or closely follows, a title in the same article.
    title_bonuses = {}
    title_distance = float("inf")
    title_in_article = False
    for block in page.blocks:
        if block.element.block.name == "h1":
            title_distance = 0
            title_in_article = block.element.in_article
        elif title_in_article and not block.element.in_article:
            title_distance = float("inf")
        elif block.n_words >= _SHORT_BLOCK_WORDS or block.element.block.name == "p":
            title_bonuses.setdefault(block.element.box, 2 * exp(-title_distance / 50))
        title_distance += block.n_words + 20 * block.link_share * (
            block.element.block.name != "h1"
        )

    def score(element: Element) -> float:
        markup_boost = (
            5 if element.in_article else 1.4 if element.in_named_article else 1
        )
        return (
            sqrt(element.mass)
            * weights[element]
            * markup_boost
            * (1 + title_bonuses.get(element.box, 0))
        )

    core = max(reversed(elements), key=score)
    return core if core.mass else elements[0]


def _body_text_range(page: Page, core: Element) -> tuple[int, int]:
    """Return the first and last block index of the core's own text, excluding trailing headings."""
    core_indices = range(core.first, core.last + 1)
    body_indices = [
        i for i in core_indices if _is_body_text(page.blocks[i], core)
    ] or core_indices
    end_candidates = (
        i for i in reversed(body_indices) if not _introduces_more(i, page.blocks[i])
    )
    return body_indices[0], next(end_candidates, body_indices[-1])


def _is_body_text(block: Block, core: Element) -> bool:
    is_text = block.element.block.name != "div" or block.n_words > _SHORT_BLOCK_WORDS
    return is_text and block.element.box is core.box and block.link_share < 0.5


def _find_title(page: Page, first: int, last: int) -> int | None:
    """Return the index of the first non-boilerplate h1 in the range, or else one just before it."""
    lookback = range(first - 1, max(first - 1 - _TITLE_LOOKBACK_BLOCKS, -1), -1)
    for i in chain(range(first, last + 1), lookback):
        block = page.blocks[i]
        if block.element.block.name == "h1" and not any(block.element.hints):
            return i
        if i < first and block.element.block.name == "li" and block.link_share > 0.5:
            break
    return None


def _find_wrappers(page: Page, core: Element, ancestors: set[Element]) -> set[Element]:
    """Return the elements that may wrap the article.

    If the page marks an article but leaves it empty, an untitled core is not taken as the article.
    """
    if core.in_named_article or core.holds_title:
        return ancestors
    empty_articles = (
        e
        for e in page.elements
        if e.cues.is_article and not (e.n_blocks or e.in_hidden)
    )
    return ancestors.intersection(_self_and_ancestors(next(empty_articles, core)))


def _inherit_hints(
    elements: list[Element], core: Element, wrappers: set[Element]
) -> None:
    """Propagate hints top-down. A hint on a wrapper of the core needs full confidence to apply."""
    for element in elements[1:]:
        parent, kind = element.parent, element.cues.kind
        if element not in wrappers or element.trust == 1 or any(parent.hints):
            is_near_core = parent in (core, core.parent) and parent.name not in (
                "",
                "body",
            )
            is_core_header = (
                element.holds_title and is_near_core and not element.link_words
            )
            element.hints = _decay_hints(
                parent.hints, kind if element.trust and not is_core_header else None
            )
            is_listing = element.is_record or (
                element.holds_records and not element.holds_title
            )
            element.in_record = is_listing or parent.in_record


@lru_cache(4096)
def _decay_hints(hints: tuple[float, ...], fresh_kind: int | None) -> tuple[float, ...]:
    decayed = (max(hint * _FADING, min(hint, _MOST_FADED)) for hint in hints)
    return tuple(
        1 if kind == fresh_kind else hint for kind, hint in zip(KINDS, decayed)
    )
