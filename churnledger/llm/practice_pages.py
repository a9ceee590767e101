"""Synthetic labelled pages for the extractor, randomly generated from common layout components.

Main-content labels come from how each page was generated, so they are independent of the
extractor's rules. Each component has a semantic tag, a descriptive class name or neither, and
articles and their wrappers are sometimes given misleading names.
"""

import random
import re
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnledger.llm.tasks import Batches, map_batches


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 2000) -> DataFrame:
    """Generate the `html` and `main_text` of `num_pages` pages, deterministically."""
    return map_batches(
        spark.range(num_pages), _generate_page_batches, "html string, main_text string"
    )


def compose(seed: int) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    html = generator.page()
    return html, "\n".join(sorted(generator.kept, key=html.index))


class _PageGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.kept, self._numbers = [], count()
        self._tag_rate, self._name_rate = self.choices([0, 0.5, 0.9], k=2)

    def page(self) -> str:
        """Generate a page with boilerplate around an article, which may have several wrappers."""
        if self._chance(0.02):
            return self._box(
                self._paragraphs(False), self.choice(["nav", "footer", "aside"])
            )
        inner = self._article()
        for _ in range(self.randrange(4)):
            tags = [
                "div",
                "div",
                "form",
                "td",
                *["main"] * 4 * self._chance(self._tag_rate),
            ]
            tag = "nav" if "<h1>" in inner and self._chance(0.03) else self.choice(tags)
            # A site that uses <main> also marks up the boilerplate inside it.
            boilerplate = self._inset if tag == "main" else self._clutter
            before = self._some(0.2, boilerplate)
            after = self._some(0.4, self._comments, boilerplate)
            inner = (
                self._columns(inner) if tag != "main" and self._chance(0.2) else inner
            )
            inner = self._box(before + inner + after, tag, named=self._chance(0.2))
        top = self._some(0.5, self._masthead, self._menu, self._clutter)
        bottom = self._some(
            0.5, self._comments, self._clutter, self._clutter, self._menu
        )
        return (
            f"<body>{top}{inner}{bottom}</body>"
            if self._chance(0.8)
            else top + inner + bottom
        )

    def _article(self) -> str:
        is_semantic = self._chance(self._tag_rate)
        tag = self.choice(["article", "article", "main"]) if is_semantic else "div"
        header = self._some(
            0.8, lambda: self._block(True, self.choice(["h1", "h1", "h2"]), 2, 9)
        )
        has_intro = header and self._chance(0.2)
        header += self._block(True, "p", 10, 40) if has_intro else ""
        if header and self._chance(0.7 if has_intro else 0.25):
            byline = self._some(0.4, lambda: self._block(True, "p", 2, 5))
            header = self._box(
                header + byline, self.choice(["header", "div"]), self._chance(0.3)
            )

        class_attr = f' class="c{next(self._numbers)}"'
        parts = range(self.randint(2, 4))
        wrapper_tag = (
            "article" if tag != "article" and self._chance(self._tag_rate) else "div"
        )

        def build_sections() -> str:
            return "".join(self._section() for _ in parts)

        body_builders = [
            lambda: header
            + self._box(self._paragraphs(True, 2) + self._flow(), wrapper_tag),
            lambda: header + self._paragraphs(True, 2) + self._flow(),
            lambda: header + self._flow(),
            lambda: header
            + "".join(f"<div{class_attr}>{self._flow()}</div>" for _ in parts),
            lambda: header + self._some(0.6, self._flow) + build_sections(),
            lambda: f"<section>{header}{self._flow()}</section>{build_sections()}",
            lambda: header + self._flow() + self._box(self._paragraphs(True)),
        ]
        body = self.choice(body_builders[:2] if has_intro else body_builders)()
        if is_semantic and self._chance(0.3):
            body = self._box(body) + self._some(
                0.6, lambda: self._box(self._paragraphs(True))
            )
        article = self._box(body, tag, named=self._chance(0.1))
        return self._box(article, tag) if self._chance(0.07) else article

    def _flow(self) -> str:
        def build_list(container_tag: str, item_tag: str) -> str:
            items = "".join(
                self._block(True, item_tag, 1, 30) for _ in range(self.randint(1, 5))
            )
            return self._box(
                f"<tr>{items}</tr>" if item_tag == "td" else items, container_tag
            )

        builders = [
            lambda: build_list(
                *self.choice([("ul", "li"), ("table", "td"), ("blockquote", "p")])
            ),
            lambda: f"<figure><img>{self._block(True, 'figcaption', 2, 12)}</figure>",
            lambda: self._block(True, self.choice(["h2", "h3"]), 1, 6)
            + self._paragraphs(True),
            lambda: self._paragraphs(True),
            self._inset,
            self._inset,
        ]
        first = self._some(0.1, self._inset) + self._block(True, "p", 10, 70)
        return first + "".join(
            build() for build in self.choices(builders, k=self.randrange(5))
        )

    def _section(self) -> str:
        id_attr = ' id="related-work"' * self._chance(0.3)
        heading = self._some(0.7, lambda: self._block(True, "h2", 1, 5))
        return f"<section{id_attr}>{heading}{self._flow()}</section>"

    def _inset(self) -> str:
        return self.choice(
            [
                lambda: self._box(
                    self._words(False, 1, 20), self.choice(["div", "p"]), True
                ),
                lambda: self._box(
                    self._paragraphs(False), self.choice(["div", "section"]), True
                ),
                lambda: self._box(
                    self._paragraphs(False), self.choice(["aside", "footer"])
                ),
                lambda: self._box(
                    self._words(False, 1, 9), self.choice(["dialog", "nav", "form"])
                ),
                lambda: self._box(self._paragraphs(False), "article"),
                lambda: self._box(
                    self._comments(), self.choice(["div", "section"]), True
                ),
                lambda: self._box(f'<a href="/">{self._words(False, 1, 8)}</a>'),
                self._menu,
            ]
        )()

    def _clutter(self) -> str:
        heading = self._some(
            0.3, lambda: self._block(False, self.choice(["h2", "h3"]), 1, 6)
        )
        text = (
            self._block(False, "p", 3, 25)
            if self._chance(0.7)
            else self._words(False, 3, 20)
        )
        tag = self.choice(["aside", "footer", "article", "header"])
        return self._furniture(heading + text, tag)

    def _masthead(self) -> str:
        site_title = f'<h1><a href="/">{self._words(False, 1, 3)}</a></h1>'
        tagline = self._some(0.4, lambda: self._block(False, "p", 2, 9))
        return self._furniture(site_title + tagline, "header")

    def _menu(self) -> str:
        labels = (self._words(False, 1, 4) for _ in range(self.randint(3, 7)))
        links = (f'<li><a href="/">{label}</a>' for label in labels)
        menu = f"<ul>{''.join(links)}</ul>"
        return self._furniture(menu, "nav") if self._chance(0.7) else menu

    def _comments(self) -> str:
        tag = "article" if self._chance(self._tag_rate / 2) else "div"
        class_id = next(self._numbers)
        bodies = (self._paragraphs(False) for _ in range(self.randint(1, 5)))
        comments = (f'<{tag} class="c{class_id}">{body}</{tag}>' for body in bodies)
        return self._furniture("".join(comments), "section")

    def _furniture(self, inner: str, semantic_tag: str) -> str:
        tag = semantic_tag if self._chance(self._tag_rate) else "div"
        return self._box(inner, tag, named=self._chance(self._name_rate))

    def _box(self, inner: str, tag: str = "div", named: bool = False) -> str:
        boilerplate_attr = self.choice(
            ['class="sidebar"', 'id="comments"', 'class="share-tools"']
        )
        if tag != "section" and self._chance(0.2):
            boilerplate_attr = 'id="cookie-bar"'
        generic_attr = f'class="c{next(self._numbers)}"' * self._chance(0.5)
        return f"<{tag} {boilerplate_attr if named else generic_attr}>{inner}</{tag}>"

    def _columns(self, element: str) -> str:
        """Put an element (unwrapped if a div) beside a boilerplate column of the same class."""
        div_match = re.fullmatch("<div [^>]*>(.*)</div>", element)
        columns = self.sample(
            [div_match[1] if div_match else element, self._block(False, "p", 3, 25)], 2
        )
        return "".join(f'<div class="column">{column}</div>' for column in columns)

    def _paragraphs(self, is_main: bool, min_count: int = 1) -> str:
        return "".join(
            self._block(is_main, "p", 1, 40)
            for _ in range(min_count + self.randrange(2))
        )

    def _block(self, is_main: bool, tag: str, min_words: int, max_words: int) -> str:
        start, end = self.choice(
            [("", "")] * 9 + [("<b>", "</b>"), ("", "<br>"), ("<i>", "</i>")]
        )
        if tag == "p" and self._chance(0.03) and min_words == 1:
            start, end = '<a href="/">', "</a>"
        return (
            f"<{tag}>{start}{self._words(is_main, min_words, max_words)}{end}</{tag}>"
        )

    def _words(self, is_main: bool, min_words: int, max_words: int) -> str:
        text = f"({next(self._numbers)})" + " word" * (
            self.randint(min_words, max_words) - 1
        )
        self.kept += [text] * is_main
        return text

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self.random() < probability


def _generate_page_batches(batches: Batches) -> Batches:
    for batch in batches:
        pages = list(map(compose, batch["id"].to_pylist()))
        yield pa.record_batch(list(map(list, zip(*pages))), ["html", "main_text"])
