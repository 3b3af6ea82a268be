"""Derive heuristic hints from an element's tag, role, classes and id. No hint is conclusive."""

import re
from functools import lru_cache
from typing import NamedTuple

LANDMARK, FURNITURE, AMBIGUOUS = KINDS = range(3)


def names(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADING_TAGS = names("h1 h2 h3 h4 h5 h6")

# Tags and ARIA roles of regions outside an article. Weak landmarks may also wrap or introduce one.
_LANDMARKS = names(
    """alert alertdialog aside banner complementary contentinfo dialog footer label menu nav
    navigation search"""
)
_WEAK_LANDMARKS = names("form header")

# Class and id keywords for ads, user comments, other boilerplate, terms that may be boilerplate or
# a topic, articles, and the regions that contain articles.
_ADVERT_WORDS = names("ad ads advert promo sponsor")
_COMMENT_WORDS = names("comment replies reply thread")
_BOILERPLATE_WORDS = names(
    """banner breadcrumb consent cookie copyright footer masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup sidebar subscribe toolbar topbar"""
)
_AMBIGUOUS_WORDS = names(
    """alert aside disclaimer discussion foot header recommended related share sharing side social
    widget"""
)
_ARTICLE_WORDS = names("article entry post story")
_REGION_WORDS = names("body content main")
# Layout-only words, stripped so that "commentlist" is as strong a hint as "comment".
_LAYOUT_WORDS = names("area bar block box column container list section wrap wrapper")
_LAYOUT_SUFFIX = re.compile(f"s?(?:{'|'.join(sorted(_LAYOUT_WORDS))})?$")
# Keywords at least this long also match as a prefix of a longer word.
_STEM_LENGTH = 6

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A class such as "has-sidebar" describes the element's context, not the element itself.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Cues(NamedTuple):
    """Content and boilerplate hints for an element.

    ``kind`` is the hinted boilerplate category, if any. ``is_plain`` means the hint matches an
    entire name, ``is_topical`` that it could also be a section title, and ``is_faint`` that it is
    only part of an unrelated word or phrase. ``style`` is the first CSS class.
    """

    is_hidden: bool = False
    is_link: bool = False
    is_article: bool = False
    names_article: bool = False
    is_advert: bool = False
    is_header: bool = False
    kind: int | None = None
    is_plain: bool = False
    is_topical: bool = False
    is_faint: bool = False
    style: str = ""
    is_bare: bool = True


@lru_cache(4096)
def cues_of(name: str, attributes: str, in_heading: bool = False) -> Cues:
    """Extract cues from an element's tag name and attributes.

    Ids and in-page links in headings are ignored, as they are anchors that repeat the heading text.
    """
    if name in ("html", "body"):
        return Cues()
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    classes, roles = attrs.get("class", "").split(), {
        name,
        attrs.get("role", "").lower(),
    }
    if in_heading:
        attrs.pop("id", None)
        classes = [
            css_class for css_class in classes if "header" not in css_class.lower()
        ]
    custom_tag = name if "-" in name else ""
    labels = [*classes, custom_tag, attrs.get("id", ""), attrs.get("itemprop", "")]
    tokens = _MODIFIER_CLASS.sub("", " ".join(labels)).split()
    token_words = [
        [word.lower() for word in _WORD.findall(token)] or [""] for token in tokens
    ]

    def matches(keywords: frozenset[str], quantifier=any) -> bool:
        stems = tuple(word for word in keywords if len(word) >= _STEM_LENGTH)
        return any(
            quantifier(w in keywords or w.startswith(stems) for w in words)
            for words in token_words
        )

    is_article = "article" in roles or attrs.get("itemprop") == "articleBody"
    is_article |= matches(_ARTICLE_WORDS, all)
    has_content_name = (
        is_article or "main" in roles or matches(_ARTICLE_WORDS | _REGION_WORDS, all)
    )
    boilerplate_words = _ADVERT_WORDS | _COMMENT_WORDS | _BOILERPLATE_WORDS
    is_sponsored = "sponsored" in attrs.get("rel", "").split()
    is_landmark = bool(roles & (_LANDMARKS | _WEAK_LANDMARKS))
    hints = (
        is_landmark,
        is_sponsored or matches(boilerplate_words),
        matches(_AMBIGUOUS_WORDS),
    )
    is_strong_hint = (
        is_landmark
        or is_sponsored
        or matches(_ADVERT_WORDS)
        or any(map(_is_boilerplate_name, token_words))
    )
    n_section_signals = (name == "section") + (not classes)
    is_never_topic = is_landmark or matches(_ADVERT_WORDS | _COMMENT_WORDS)
    is_decorative = name in ("a", "i", "span") and attrs.get("aria-hidden") == "true"
    is_invisible = "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return Cues(
        is_hidden=is_invisible or is_decorative,
        is_link=name == "a"
        and "href" in attrs
        and not (in_heading and attrs["href"][:1] == "#"),
        is_article=is_article,
        names_article=has_content_name,
        is_advert=matches(_ADVERT_WORDS),
        is_header=name == "header" or matches(names("header")),
        kind=next((kind for kind in KINDS if hints[kind]), None),
        is_plain=bool(roles & _LANDMARKS)
        or (matches(boilerplate_words, all) and not has_content_name),
        is_topical=not is_never_topic
        and n_section_signals >= (2 if hints[FURNITURE] else 1),
        is_faint=not is_strong_hint,
        style=classes[0] if classes else "",
        is_bare=not tokens,
    )


def _is_boilerplate_name(words: list[str]) -> bool:
    """Check if a name has a whole boilerplate keyword, or is short and ends in an ambiguous one."""
    roots = [
        _LAYOUT_SUFFIX.sub("", word, count=1)
        for word in words
        if word not in _LAYOUT_WORDS
    ]
    if not (_COMMENT_WORDS | _BOILERPLATE_WORDS).isdisjoint([*words, *roots]):
        return True
    return 0 < len(roots) <= 2 and roots[-1] in _AMBIGUOUS_WORDS
