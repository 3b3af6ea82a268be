"""Generate synthetic HTML pages in varied layouts, labelled with their article text."""

from random import Random

from tests.llm.corpora import prose

NAMING_SCHEMES = ("tags", "classes", "meaningless")
_TOPICS = ("discussion", "related-work", "methods")
# Maps each page section to its HTML5 tag and semantic class names.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu main-nav navbar"),
    "top": ("header", "masthead topbar site-header"),
    "bottom": ("footer", "footer site-footer copyright"),
    "side": ("aside", "sidebar side-column widget-area"),
    "article": ("article", "post entry story article-body"),
    "main": ("main", "main content page"),
    "advert": ("div", "ad ad-slot sponsored advertisement"),
    "notice": ("div", "cookie-notice consent notice alert disclaimer"),
    "comments": ("section", "comments commentlist comments-area discussion"),
    "related": ("div", "related share-tools recommended"),
    "wrapper": (
        "div",
        "nav-open content-sidebar-wrap comments-open container ads-enabled",
    ),
}


class _PageGenerator:
    def __init__(self, seed: int, naming_scheme: str):
        self.random = Random(seed)
        self.naming = naming_scheme
        self.article = []
        self.is_named = naming_scheme != "meaningless"

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def text(self, min_words: int, max_words: int) -> str:
        text = prose(
            self.random.getrandbits(32), self.random.randint(min_words, max_words)
        )
        return text if max_words > 8 and self.chance(0.9) else text.rstrip(".")

    def part(self, section: str, inner_html: str) -> str:
        tag, classes = _PAGE_SECTIONS[section]
        if not self.is_named:
            return self.box(inner_html)
        if self.naming == "tags" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        return f"<div class={self.random.choice(classes.split())}>{inner_html}</div>"

    def box(self, inner_html: str) -> str:
        return f"<div class=x{self.random.randrange(10**6)}>{inner_html}</div>"

    def links(self, max_words: int = 2) -> str:
        count = self.random.randint(2, 6)
        links = [f"<a href=/>{self.text(1, max_words)}</a>" for _ in range(count)]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return list_html if self.chance(0.7) else self.box(" ".join(links))

    def other(self, max_words: int) -> str:
        return f"{'<p>' * self.chance(0.6)}{self.text(4, max_words)}"

    def own(
        self, tag: str, min_words: int, max_words: int, template: str = "{}"
    ) -> str:
        self.article.append(self.text(min_words, max_words))
        return f"<{tag}>{template.format(self.article[-1])}</{tag}>"

    def insert(self) -> str:
        """Generate an element between paragraphs. Only semantic markup gets boilerplate here."""
        inline_ad = " <span class=ad>Buy one now.</span>" * self.is_named
        table_rows = (
            f"<tr>{self.own('td', 1, 3)}{self.own('td', 1, 3)}" for _ in range(3)
        )
        source_links = (self.own("li", 2, 8, "<a href=/>{}</a>") for _ in range(3))
        element_factories = [
            lambda: f"<ol>{''.join(source_links)}</ol>",
            lambda: self.own("h2", 1, 6),
            lambda: self.own("p", 1, 4),
            lambda: self.own("p", 2, 6, "<a href=/>{}</a>"),
            lambda: self.own("p", 9, 40, "{}" + inline_ad),
            lambda: self.box(self.own(self.random.choice(["div", "p"]), 2, 20)),
            lambda: f"<figure><img>{self.own('figcaption', 2, 12)}</figure>",
            lambda: f"<ul>{''.join(self.own('li', 1, 12) for _ in range(3))}</ul>",
            lambda: f"<table>{''.join(table_rows)}</table>",
            lambda: f"<ul>{self.own('li', 2, 8, '<a href=/>{}</a>')}</ul>",
        ]
        if self.is_named and self.chance(0.3):
            return self.part(
                self.random.choice(["advert", "side", "notice"]), self.other(120)
            )
        return self.random.choice(element_factories)()

    def paragraphs(self, tag: str, max_paragraphs: int) -> str:
        html = self.own(tag, 25, 110)
        for _ in range(self.random.randrange(max_paragraphs)):
            html += (self.insert() if self.chance(0.5) else "") + self.own(tag, 10, 110)
        return html

    def comments(self) -> str:
        template = "<div class=c><div><a href=/>{}</a> 2025</div><p>{}</div>"
        count = self.random.randint(2, 7)
        items = "".join(
            template.format(self.text(1, 2), self.text(3, 90)) for _ in range(count)
        )
        if self.is_named and self.chance(0.3):
            items = "".join(f"<p>{self.text(10, 120)}" for _ in range(count - 1))
            return f"<div id=comments>{items}</div>"
        heading = f"<h3>{self.text(1, 3)}</h3>" * self.chance(0.5)
        if self.chance(0.2):
            entries = (
                f"<li><p>{self.text(1, 2)}:<p>{self.text(3, 90)}" for _ in range(count)
            )
            return f"{heading}<ol>{''.join(entries)}</ol>"
        if self.chance(0.3):
            return heading + self.part("comments", items)
        return self.part("comments", heading + items)

    def appendix(self) -> str:
        """Generate trailing article content whose markup resembles comments or a sidebar."""

        def make_question() -> str:
            self.article.append(f"{self.text(2, 6)}?")
            return f"<p>{self.article[-1]}"

        make_item = self.random.choice(
            [
                lambda: f"<details>{self.own('summary', 1, 6)}{self.own('p', 9, 60)}</details>",
                lambda: f"<div class=q>{make_question()}{self.own('p', 9, 60)}</div>",
                lambda: self.own("h3", 1, 4) + self.box(self.own("p", 9, 30)),
            ]
        )
        return "".join(make_item() for _ in range(self.random.randint(1, 3)))

    def story(self) -> str:
        if self.is_named and self.chance(0.04):
            return ""
        if self.chance(0.05):
            return self.own("h2", 1, 8) + self.box(self.paragraphs("p", 6))
        header = self.own("h1", 1, 8, "<a href=/>{}</a>" if self.chance(0.1) else "{}")
        if self.naming == "tags" and self.chance(0.15):
            return header + self.own("p", 1, 8)
        if self.chance(0.15):
            header, self.article = "", []
        elif self.chance(0.3):
            header += self.own("p", 10, 30) if self.chance(0.5) else ""
            header = (
                f"<header>{header}</header>"
                if self.naming == "tags"
                else self.box(header)
            )
        body = self.paragraphs("div" if self.chance(0.1) else "p", 6)
        for topic in _TOPICS[: self.random.choice([0, 0, 0, 1, 3])]:
            body += f"<section id={topic}>{self.own('h2', 1, 4)}{self.paragraphs('p', 2)}</section>"
        body = self.box(body) if self.chance(0.4) else body
        if self.chance(0.25):
            body += self.box(
                self.paragraphs("p", 2) if self.is_named else self.own("p", 9, 30)
            )
        body += self.appendix() if self.chance(0.15) else ""
        body += self.part("related", self.links(8)) * self.chance(0.3)
        return header + body + self.comments() * self.chance(0.15)

    def flat_page(self) -> str:
        header = self.part("menu", self.links()) if self.chance(0.5) else self.links()
        body = self.paragraphs(self.random.choice(["p", "p", "div"]), 3)
        footer = self.part("bottom", self.text(2, 8)) + self.links() * self.chance(0.5)
        return header * self.chance(0.7) + body + footer * self.chance(0.6)

    def page(self) -> str:
        if self.chance(0.1):
            return self.flat_page()
        max_words = 120 if self.is_named else 30
        site_name = "<{0}>{1}</{0}>".format(
            self.random.choice(["h1", "div", "p"]), self.text(1, 7)
        )
        menu = self.part("menu", self.links())
        header = (
            self.part("top", site_name + menu) if self.chance(0.7) else self.links()
        )
        header += self.part("notice", self.other(max_words)) * self.chance(0.3)
        header += self.part("advert", self.other(20)) * self.chance(0.4)

        main = self.story()
        if not (self.is_named and main and self.chance(0.1)):
            main = self.part("article", main)
            if self.article and self.chance(0.3):
                main += self.box(f"<p>{self.text(10, max_words + 20)}")
        main += self.comments() * self.chance(0.4)
        main += f"<form><p>{self.text(4, 60)}<input></form>" * self.chance(0.2)
        sidebar = (
            f"<h3>{self.text(1, 3)}</h3>{self.other(max_words + 20)}{self.links(6)}"
        )
        columns = [self.part("main", main) if self.chance(0.6) else main]
        columns.insert(self.chance(0.7), self.part("side", sidebar) * self.chance(0.6))
        content = (
            self.part("wrapper", "".join(columns))
            if self.chance(0.4)
            else "".join(columns)
        )

        footer = self.links() * self.chance(0.5) + self.other(max_words)
        page = header + content + self.part("bottom", footer)
        variants = [page, page, self.part("wrapper", page), f"<form>{page}"]
        return f"<body>{self.random.choice(variants)}"


def generate_labelled_pages(
    seeds: range, schemes: tuple[str, ...] = NAMING_SCHEMES
) -> list[tuple[str, str]]:
    """Return an ``(html, main_text)`` pair for each seed."""
    generators = (_PageGenerator(seed, schemes[seed % len(schemes)]) for seed in seeds)
    return [
        (generator.page(), "\n\n".join(generator.article)) for generator in generators
    ]
