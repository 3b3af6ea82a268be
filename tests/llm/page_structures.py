"""Pages with similar article and boilerplate markup, paired with their expected article blocks.

All content is synthetic, including the reader comments.
"""

from tests.llm.corpora import prose

A, B, C, D = (prose(seed, n_words) for seed, n_words in enumerate((60, 45, 50, 40)))
SHORT, LONG = prose(10, 30), prose(11, 90)
_LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Shop</a></ul>"
)
_TEASER = f"<div class=k><h3><a href=/>Some other story</a></h3><p>{SHORT}</div>"


def _make_page(inner_html: str) -> str:
    return f"<nav>{_LINKS}</nav>{inner_html}<footer><p>All rights reserved.</footer>"


def _make_titled_element(
    tag: str, extra_html: str, *extra_blocks: str
) -> tuple[str, list[str]]:
    """Return a page and its expected article blocks.

    The ``tag`` element contains a title and an opening paragraph, followed by ``extra_html``.
    """
    return _make_page(f"<{tag}><h1>Head</h1><p>{A}</p>{extra_html}</{tag}>"), [
        "Head",
        A,
        *extra_blocks,
    ]


STRUCTURES = {
    "parted by an advert": (
        _make_page(
            f"<div><h1>Head</h1><p>{A}</div><div class=ad>{SHORT}</div><div><p>{B}<p>{C}</div>"
        ),
        ["Head", A, B, C],
    ),
    "untitled and parted by an advert": (
        _make_page(
            f"<main><div class=a><p>{A}<p>{B}</div><div class=ad>Buy</div><div class=b><p>{C}"
        ),
        [A, B, C],
    ),
    "parted by a figure": (
        _make_page(
            f"<div class=article-body><p>{A}<p>{B}</div><figure><figcaption>A view</figure>"
            f"<div class=article-body><p>{C}</div>"
        ),
        [A, B, "A view", C],
    ),
    "articles side by side": (
        _make_page(
            f"<article><h2>One</h2><p>{A}<p>{B}</article><article><h2>Two</h2><p>{C}</article>"
        ),
        ["One", A, B, "Two", C],
    ),
    "sections without a wrapper": (
        _make_page(
            f"<section><h1>One</h1><p>{A}</section><section><h2>Two</h2><p>{B}</section>"
        ),
        ["One", A, "Two", B],
    ),
    "a lesser heading as the title": (
        _make_page(f"<div class=a><h2>Head</h2><div class=b><p>{A}<p>{B}</div></div>"),
        ["Head", A, B],
    ),
    "a footer built like the article": (
        f"{_LINKS}<div class=k><h1>Head</h1><p>{A}<p>{B}</div><div class=k><p>{SHORT}</div>",
        ["Head", A, B],
    ),
    "a short article beside a long box": (
        _make_page(
            f"<main><article><h1>Head</h1><p>Closed all day.</article><div class=k><p>{LONG}"
        ),
        ["Head", "Closed all day."],
    ),
    "an empty article": (
        f"{_LINKS}<article></article><div class=site-footer><p>{LONG}</div>",
        [],
    ),
    "a transcript": (
        _make_page(
            f"<article><h1>Head</h1><div class=t><p>Host:<p>{A}</div>"
            f"<div class=t><p>Guest:<p>{B}</div></article>"
        ),
        ["Head", "Host:", A, "Guest:", B],
    ),
    "folded answers": _make_titled_element(
        "main", f"<details><summary>Why</summary><p>{B}</details>" * 3, *["Why", B] * 3
    ),
    "an interview": _make_titled_element(
        "main", f"<div class=q><p>Why?<p>{B}</div>" * 2, *["Why?", B] * 2
    ),
    "a glossary": _make_titled_element(
        "main", f"<div><dt>Term<dd>{B}</div>" * 3, *["Term", B] * 3
    ),
    "labelled steps": _make_titled_element(
        "article",
        f"<ol><li><p>First<p>{B}<li><p>Then<p>{C}</ol>",
        "First",
        B,
        "Then",
        C,
    ),
    "signed comments in the article": _make_titled_element(
        "article", f"<ol>{f'<li><p>Someone wrote:<p>{LONG}' * 2}</ol>"
    ),
    "comments under dated headings": _make_titled_element(
        "main", f"<div class=z><h4>Someone on 2 May 2025</h4><p>{SHORT}</div>" * 2
    ),
    "comments in microdata": _make_titled_element(
        "article", f"<div itemprop=comment><p>{LONG}</div>"
    ),
    "teasers": _make_titled_element(
        "main", f"<h2>Read next</h2><div class=g>{_TEASER * 2}</div>"
    ),
    "a closing box of links": _make_titled_element(
        "article", f"<div class=k><h3>Pass it on</h3>{_LINKS}</div>"
    ),
    "anchors of headings": _make_titled_element(
        "article",
        f"<h2 id=navigation>Navigation<a href=#n aria-hidden=true>#</a></h2><p>{B}"
        f"<h2 class=section-header><span id=Advertising>Advertising</span></h2><p>{C}",
        *("Navigation", B, "Advertising", C),
    ),
    "names that only resemble hints": _make_titled_element(
        "article",
        f"<div class=commentary><p>{B}</div><p class=share-quote>{C}"
        f"<div class=subscriber-only><p>{D}</div>",
        *(B, C, D),
    ),
    "a quotation's source": _make_titled_element(
        "article",
        f"<blockquote><p>{B}<footer>Someone</footer></blockquote><p>{C}",
        B,
        "Someone",
        C,
    ),
    "inline boilerplate as a whole paragraph": _make_titled_element(
        "article",
        f"<span class=cookie-notice>{SHORT}</span><p>{B} <a rel=sponsored href=/>in a sentence</a>"
        f"<p><a rel=sponsored href=/>Buy one now</a><p>{C}",
        *(f"{B} in a sentence", C),
    ),
    "custom elements and a search box": _make_titled_element(
        "main",
        f"<div role=search>Find</div><p>{B}</p><cookie-banner><p>{SHORT}</p></cookie-banner>",
        B,
    ),
    "a form between paragraphs": _make_titled_element(
        "article", f"<form><p>{SHORT}<input></form><p>{B}", B
    ),
}
