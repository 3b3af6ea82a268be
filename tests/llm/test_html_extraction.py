"""Tests for HTML main text extraction. All pages are synthetic, some deliberately malformed."""

import re
from collections import Counter
from html import unescape
from itertools import combinations, compress, product
from random import Random

import numpy as np
import pytest

from footfall.llm.html_blocks import Page
from footfall.llm.html_extraction import (
    WEIGHTS,
    adapt_weights,
    extract_articles,
    fit_weights,
    minimum_cut,
    with_main_text,
)
from footfall.llm.html_features import FEATURES, extract_features
from footfall.llm.queries import main_texts
from footfall.sources.literals import create_literal_df
from tests.llm.corpora import prose, table, with_conflicting_columns, write_corpus
from tests.llm.layouts import generate_labelled_pages
from tests.llm.page_structures import STRUCTURES
from tests.support import assert_rows, get_physical_plan, read_table

ONE = prose(1, 60)
TWO = prose(2, 45)
OTHER = prose(3, 120)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href=/b>Shop</a></ul>"

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    f"<nav>{LINKS}</nav><article></article><footer>{OTHER}</footer>": "",
    f"""<!DOCTYPE html><head><title>Title</title><style>p {{}}</style></head>
    <body class="has-sidebar"><header><h1>Site</h1>{LINKS}</header>
    <div id=cookieNotice><p>{OTHER}</div>
    <main><article><header><h1>The  head&shy;line</h1></header><p>{ONE}</p>
    <div class="ad-slot"><p>{OTHER}</div><script>let end = "</p></article>"</script>
    <p>Yes.<p hidden>{OTHER}<p>A <a href="x>y">li</a>nk &amp;lt; &#233;<br>more<!-- <p>no -->
    </article><section class="comments"><article><p>{OTHER}</article></section>
    <form><p>{OTHER}<textarea><p>typed</textarea><button>Send</button></form></main>
    <aside><p>{OTHER}</aside><footer><p>{OTHER}</footer>""": (
        f"The head\N{SOFT HYPHEN}line\n\n{ONE}\n\nYes.\n\nA link &lt; é more"
    ),
    f"<div>{LINKS}</div><div><P>{ONE}<H2>Next</H2><P>{TWO}</div><div>Site 2025</div>": (
        f"{ONE}\n\nNext\n\n{TWO}"
    ),
    f"<form>{LINKS}<table><tr><td>{ONE}<td>{TWO}</table></form>": f"{ONE}\n\n{TWO}",
    f"</p></div><article><p><b>1 < 2 {ONE}<p><svg/>{TWO}</b></i> <a href='cut": (
        f"1 < 2 {ONE}\n\n{TWO}"
    ),
    f"<main>&#{'9' * 5000}; &#{'0' * 5000}65;": "\N{REPLACEMENT CHARACTER} A",
    f"<main>{'<div>' * 20_000}{ONE}<script>never closed": ONE,
    f"<main>{'<p>A line.' * 20_000}": "\n\n".join(["A line."] * 20_000),
}
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
MENU = f"<nav>{LINKS}</nav>"
MISLEADING_TEMPLATES = [
    f'<div class="site nav-open">{MENU}<article>{{}}</article></div>',
    '<div class="site nav-open">{}</div>',
    f'{MENU}<article class="post comments-open">{{}}</article><footer>{OTHER}</footer>',
    f'{MENU}<div class="content-sidebar-wrap"><div class=entry>{{}}</div></div>',
    f"{LINKS}<div class=content-sidebar-wrap><div>{{}}</div><div class=sidebar><p>{OTHER}",
    f"<main><article>{{}}</article><ol class=commentlist><li><p>{OTHER}<li><p>{OTHER}</ol></main>",
    f"<main>{{}}<ol class=commentlist><li>{OTHER}</ol></main>",
    f"<main>{{}}<div id=disqus_thread><p>{OTHER}</div></main>",
    f"<main><article>{{}}</article><div id=q7><p>{OTHER}</div></main>",
    f"<nav>{LINKS}<main>{{}}",
]
EXPECTED_TEXT_BY_HTML |= {
    template.format(BODY): f"{ONE}\n\n{TWO}" for template in MISLEADING_TEMPLATES
}
EXPECTED_TEXT_BY_HTML |= {
    template.format(f"<h1>Head</h1>{BODY}"): f"Head\n\n{ONE}\n\n{TWO}"
    for template in MISLEADING_TEMPLATES
}
EXPECTED_TEXT_BY_HTML |= {
    f"{MENU}<article><p>{ONE}<section id={topic}><h2>{heading}</h2><p>{TWO}</section></article>": (
        "\n\n".join(filter(None, [ONE, heading, TWO]))
    )
    for topic in ("discussion", "related-work", "cookies")
    for heading in ("More", "")
}
EXPECTED_TEXT_BY_HTML |= {
    f"<article><p>{ONE} <span class=ad>Buy <b>now</b>!</span> {TWO}</article>": f"{ONE} {TWO}",
    f"<article><p>{ONE}<aside>{OTHER}</aside><p>{TWO}</article>": f"{ONE}\n\n{TWO}",
    f"{ONE}<br>{TWO}": f"{ONE} {TWO}",
    LINKS: "",
    f"<article><p>{ONE}<ul><li>a<ul><li>b</ul><li>c<ul><li>d</ul>": "\n\n".join(
        [ONE, *"abcd"]
    ),
    f"<article><p>{ONE}<pre>a <span class=comment># b</span></pre>": f"{ONE}\n\na # b",
}

REPORT_LINK = "<a href=/>The full report</a>"
EXPECTED_TEXT_BY_HTML |= dict.fromkeys(
    [
        f"{LINKS}<div class=k1><p>{ONE}<div class=k2><p>{REPORT_LINK}</div><p>{TWO}</div>",
        f"<p>{ONE}<div id=z9><h4>{REPORT_LINK}</h4></div><p>{TWO}{LINKS}<div id=z8><p>{REPORT_LINK}",
        f"<table><tr><td>{LINKS}<td><p>{ONE}<center class=v><div>{REPORT_LINK}</div></center><p>{TWO}",
    ],
    f"{ONE}\n\nThe full report\n\n{TWO}",
)
EXPECTED_TEXT_BY_HTML |= {
    html: "\n\n".join(blocks) for html, blocks in STRUCTURES.values()
}

# These class names and IDs are not semantic, so only the content after a heading determines
# whether the heading belongs to the article.
READER_COMMENTS = (
    f"<div class=k3><div><a href=/>Someone</a></div><p>{prose(4, 30)}</div>" * 2
)
AMBIGUOUS_PAGES = dict.fromkeys(
    [
        f"{LINKS}<div class=k1>{BODY}<h3>What readers say</h3>{READER_COMMENTS}</div>",
        f"{BODY}<h2>See also</h2><div id=z8>{LINKS}</div>",
        f"<table><tr><td><h4>Sections</h4>{LINKS}<td>{BODY}</table>",
    ],
    f"{ONE}\n\n{TWO}",
)
AMBIGUOUS_PAGES |= {
    f"{LINKS}<div class=k1><h2>Head</h2><div class=k2>{BODY}</div>": f"Head\n\n{ONE}\n\n{TWO}",
    f"<table><tr><td>{LINKS}<td><h3>Head</h3><div id=z9>{BODY}</div>": f"Head\n\n{ONE}\n\n{TWO}",
    f"{LINKS}<div class=k1><p>{OTHER}<h2>More</h2><div class=k2><p>{TWO}": (
        f"{OTHER}\n\nMore\n\n{TWO}"
    ),
}


def test_removes_boilerplate_from_valid_and_malformed_html(spark):
    pages_df = table(
        spark, [(None, None, html) for html in [*EXPECTED_TEXT_BY_HTML, None]], "pages"
    )
    pages_df = with_conflicting_columns(
        pages_df, "text block blocks parsed nodes labels row"
    )
    expected = [
        (html, EXPECTED_TEXT_BY_HTML[html], "mine")
        for html in [*EXPECTED_TEXT_BY_HTML, None]
    ]
    for result_df in (
        with_main_text(pages_df),
        with_main_text(pages_df, weights=adapt_weights(pages_df)),
    ):
        assert_rows(result_df.select("html", "text", "labels"), expected)
        assert get_physical_plan(result_df).count("by_slice(") == 1
    assert_rows(
        extract_articles(pages_df).select("text", "labels"),
        [row[1:] for row in expected],
    )


def create_labelled_df(spark, pages):
    return create_literal_df(spark, pages, "html string, main_text string")


def test_default_weights_match_fitted_weights_and_generalize_to_held_out_layouts(spark):
    fitted_weights = fit_weights(
        create_labelled_df(spark, generate_labelled_pages(range(3000))),
        Counter(),
        pull=1e-6,
    )
    assert fitted_weights == pytest.approx(WEIGHTS, abs=0.1)
    held_out_df = with_main_text(
        create_labelled_df(spark, generate_labelled_pages(range(20_000, 21_500)))
    )
    assert held_out_df.where("text = main_text").count() >= 0.95 * 1500


def test_fit_weights_learns_site_specific_markup(spark):
    def make_labelled_page(seed):
        first, note, last = (prose(seed + n, 40) for n in range(3))
        html = f"<article><p>{first}<div class=notice><p>{note}</div><p>{last}</article>{LINKS}"
        return html, f"{first}\n\n{note}\n\n{last}"

    weights = fit_weights(
        create_labelled_df(
            spark,
            [
                make_labelled_page(10),
                make_labelled_page(20),
                (None, ""),
                ("<p>a", None),
            ],
        )
    )
    held_out_df = create_labelled_df(spark, [make_labelled_page(30)])
    assert with_main_text(held_out_df).where("text = main_text").isEmpty()
    assert (
        with_main_text(held_out_df, weights=weights)
        .where("text <> main_text")
        .isEmpty()
    )


def test_smoothing_labels_ambiguous_blocks_from_neighbours(spark):
    pages_df = create_labelled_df(spark, AMBIGUOUS_PAGES.items())
    assert with_main_text(pages_df).where("text <> main_text").collect() == []
    assert (
        with_main_text(pages_df, smoothness=0).where("text <> main_text").count() == 3
    )


def test_extraction_selects_minimum_cost_labelling(spark, tmp_path):
    small_pages = [
        html
        for html, _ in generate_labelled_pages(range(600))
        if len(Page(html).blocks) <= 14
    ]
    rows = [
        (page_id, None, html)
        for page_id, html in enumerate([*small_pages, *AMBIGUOUS_PAGES])
        if "<span" not in html
    ]
    weights = list(adapt_weights(table(spark, rows, "pages")).values())
    expected = []
    for page_id, _, html in rows:
        page = Page(html)
        labellings = np.array(list(product((0, 1), repeat=len(page.blocks))))
        features = np.array(extract_features(page), float)
        costs = -labellings @ np.rint(100 * (features @ weights))
        for i in np.flatnonzero(features[:, FEATURES.index("is_loose_heading")]):
            costs += 600 * (labellings[:, i] != labellings[:, i + 1])
        for i, block in enumerate(page.blocks):
            for neighbour, cost in (
                (i - 1, 150 / max(block.steps / 2, 1)),
                (block.sibling, 80),
            ):
                costs += (
                    round(cost)
                    * (neighbour >= 0)
                    * (labellings[:, i] != labellings[:, neighbour])
                )
        article_blocks = compress(page.blocks, labellings[costs.argmin()])
        expected.append(
            (page_id, "\n\n".join(block.text.strip() for block in article_blocks))
        )
    assert len(expected) > 30
    result_df = main_texts(spark, write_corpus(tmp_path, pages=rows))
    assert_rows(result_df.select("page_id", "text"), expected)


def test_minimum_cut_matches_brute_force():
    rng = Random(4)
    for _ in range(300):
        terminals = [rng.randint(-6, 6) for _ in range(rng.randint(0, 7))]
        pairs = combinations(range(len(terminals)), 2)
        edges = [(a, b, rng.randint(0, 4)) for a, b in pairs if rng.random() < 0.5]
        costs = {
            labels: sum(capacity for a, b, capacity in edges if labels[a] != labels[b])
            - sum(terminal for terminal, label in zip(terminals, labels) if label)
            for labels in product((False, True), repeat=len(terminals))
        }
        min_cuts = [
            labels for labels, cost in costs.items() if cost == min(costs.values())
        ]
        assert tuple(minimum_cut(terminals, edges)) == min(min_cuts, key=sum)


def test_extracts_exact_article_text_from_crawled_pages(spark, corpus_data):
    expected = []
    for page in read_table(corpus_data, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<.*?>", "", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(main_texts(spark, corpus_data), expected)


def test_empty_corpus_returns_no_texts(spark, no_corpus):
    assert main_texts(spark, no_corpus).collect() == []
