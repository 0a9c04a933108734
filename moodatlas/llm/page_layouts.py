"""Generate labelled training pages by embedding synthetic articles in random page layouts.

Use these when no labelled pages are available. Each page is built around a known article, so its label
does not depend on any extraction heuristic. The layouts mix conventions from common site templates,
including misleading ones: wrappers named after a sidebar, a form around the whole page, and
sections called "discussion". The words are placeholders, since only the word count is a feature.
"""

import itertools
import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from moodatlas.checkpoints import checkpoint
from moodatlas.llm.html_features import (
    MODIFIER_WORDS,
    LAYOUT_WORDS,
    NAME_CATEGORIES,
    BOILERPLATE_PHRASES,
)
from moodatlas.session import get_compute_partitions

_OTHER_WORDS = "basic deep first intro long new part text user work".split()
_RARE_HEADING_TEMPLATES = ["<h1>{}</h1>", "<header><h2>{}</h2></header>"]
_BOILERPLATE_CATEGORIES = [
    category for category in NAME_CATEGORIES if category != "story"
]


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 5_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` pages with ``html`` and main ``text`` columns, deterministically for a given seed."""

    @arrow_udf("html string, text string")
    def generate_batch(page_ids: pa.Array) -> pa.Array:
        pages = [generate_page(f"{seed}/{page_id}") for page_id in page_ids.to_pylist()]
        return pa.array(pages, pa.struct({"html": pa.string(), "text": pa.string()}))

    ids_df = spark.range(n_pages, numPartitions=get_compute_partitions(spark))
    return checkpoint(
        ids_df.select(generate_batch("id").alias("page")).select("page.*")
    )


def generate_page(seed: str) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.lines)


class _PageGenerator(random.Random):
    """Builds a page from random HTML fragments, recording each article block in ``lines`` as it is generated."""

    def __init__(self, seed: str):
        super().__init__(seed)
        self.lines, self._serial = [], itertools.count()
        self._container = self.choices(
            ["article", "main", "named", "div", "td", ""], [9, 3, 4, 3, 1, 1]
        )[0]
        self._longest = self.choice(
            [4, 30, 60, 60, 150, 150, 400]
            if self._container == "article"
            else [60, 150, 400]
        )

    def page(self) -> str:
        if self._happens(0.06):
            return (
                self._paragraph()
                if self._happens(0.3)
                else self._some(self._frame, 1, 4)
            )
        title = self._own(1, 14) if self._happens(0.85) else ""
        heading_tag = "h1" if self._happens(0.9) else "h2"
        headline = (
            self._tag(
                heading_tag, "", self._link(title) if self._happens(0.1) else title
            )
            if title
            else ""
        )
        if title and self._happens(0.2):
            headline = self._tag(
                *self.choice([("header", ""), ("div", self._name("story", "header"))]),
                headline,
            )
        if self._happens(0.08):
            headline = self._paragraph() + headline
        outer_headline, inner_headline = (
            (headline, "") if self._happens(0.12) else ("", headline)
        )
        body = outer_headline + self._contained(self._story(inner_headline))
        for _ in range(self.randint(0, 2)):
            body = self._wrapped(
                self._some(self._leading, 0, 1)
                + body
                + self._some(self._trailing, 0, 2),
                bool(title),
            )
        head = (
            f"<title>{title} | {self._text(1, 3)}</title>"
            if heading_tag == "h2" or self._happens(0.6)
            else ""
        )
        return (
            head
            + self._some(self._leading, 0, 3)
            + body
            + self._some(self._trailing, 0, 3)
        )

    def _contained(self, article: str) -> str:
        state_class = f" class='{self._word('story')} {self._word(self.choice(_BOILERPLATE_CATEGORIES))}-open'"
        attrs = state_class if self._happens(0.2) else self._name("story")
        if self._container == "named":
            return self._tag(self.choice(["div", "div", "section"]), attrs, article)
        if self._container == "td":
            return f"<table><tr><td>{self._menu()}<td>{article}<tr><td>{self._trailing()}</table>"
        is_landmark = self._container in ("article", "main")
        if is_landmark and self._happens(0.3):
            suffix = (
                self._comments(is_inside=True)
                if self._happens(0.5)
                else self._interruption()
            )
            article = self._some(self._interruption, 0, 1) + article + suffix
        return self._tag(
            self._container, attrs * (is_landmark and self._happens(0.4)), article
        )

    def _wrapped(self, body: str, has_headline: bool) -> str:
        wrappers = [
            ("div", ""),
            ("div", self._name("story")),
            ("div", self._name("story", "sidebar")),
            ("form", ""),
        ]
        wrappers += [
            ("div", self._name(self.choice(_BOILERPLATE_CATEGORIES)))
        ] * has_headline
        wrappers += [("main", "")] * 2 * ("<main" not in body)
        return self._tag(*self.choice(wrappers), body)

    def _story(self, headline: str) -> str:
        intro = self._paragraph() + self._some(self._piece, 0, 3)
        if self._happens(0.45):
            body = intro + self._some(
                lambda: self._some(self._interruption, 0, 1) + self._paragraph(), 0, 4
            )
            state_class = f" class='content {self.choice(MODIFIER_WORDS)}-{self._word(self.choice(_BOILERPLATE_CATEGORIES))}'"
            attr_options = self._name("story"), state_class, self._name("sidebar")
            wrappers = [
                ("", ""),
                *(("div", attrs) for attrs in attr_options),
                ("article", ""),
            ]
            return headline + self._tag(
                *self.choices(wrappers, [20, 8, 4, self._longest > 60, 1])[0], body
            )
        intro = headline + intro
        tag = self.choice(["section", "div", "div", ""])
        heading = self.choice(
            ["<h2>{}</h2>", "<h3>{}</h3>", "<b>{}</b>", "<p>{}</p>", ""] * 2
            + _RARE_HEADING_TEMPLATES
        )
        shared_attrs = self.choice(
            ["", "", self._name(), self._name("story"), None, None]
        )

        def build_section() -> str:
            id_attr = f" id='{self._word(self.choice(_BOILERPLATE_CATEGORIES))}-{self.choice(_OTHER_WORDS)}'"
            attr_options = [
                id_attr,
                id_attr,
                self._name("vague", source="id"),
                self._name("vague") * bool(heading),
                self._name(),
            ]
            attrs = self.choice(attr_options) if shared_attrs is None else shared_attrs
            text = (
                heading.format(self._own(1, 9)) if heading else ""
            ) + self._paragraph()
            text = self._tag(
                tag * self._happens(0.15), "", text + self._some(self._piece, 0, 2)
            )
            return self._interruption() * self._happens(0.15) + self._tag(
                tag, attrs, text
            )

        attrs = self.choice([shared_attrs or "", self._name(), self._name("story")])
        toc = self._some(self._menu, 1, 3) * self._happens(0.25)
        intro = self.choice(
            [self._tag(tag, attrs, intro + toc), self._tag(tag, attrs, intro) + toc]
        )
        return intro + self._tag(
            "div" * self._happens(0.2),
            "",
            self._some(build_section, 1, self.choice([1, 3, 6])),
        )

    def _paragraph(self) -> str:
        text = self._own(
            1 if self._container == "article" else self._longest // 8, self._longest
        )
        words = text.split()
        link_probability = self.choice([0, 0, 0, 0, 0, 0.1, 0.1, 0.4])
        text = " ".join(
            self._link(word) if self._happens(link_probability) else word
            for word in words
        )
        templates = ["<p>{}</p>", "<div>{}</div>", "<br>{}<br>", "<p><b>{}</b></p>"]
        return self.choices(templates, [12, 1, 2, 1])[0].format(text)

    def _piece(self) -> str:
        """Generate a random element of the article body."""

        def build_references() -> str:
            first, *rest = self._own(3, 14).split()
            return f"<p>{' '.join([first, *(self._link(word) if self._happens(0.8) else word for word in rest)])}</p>"

        def build_code_block() -> str:
            return f"<pre><code><span{self._name('comments')}>{self._own(1, 40)}</span></code></pre>"

        def build_table() -> str:
            return self._tag(
                "table",
                "",
                self._some(
                    lambda: f"<tr><td>{self._own(1, 4)}<td>{self._own(1, 9)}", 1, 3
                ),
            )

        rare_builders = [
            build_references,
            build_references,
            build_code_block,
            build_table,
            lambda: self._tag(
                self.choice(["ul", "ol"]),
                "",
                self._some(lambda: f"<li>{self._own(1, 25)}", 2, 4),
            ),
            lambda: self._tag("blockquote", "", self._paragraph()),
            lambda: f"<figure><img src=x><figcaption>{self._own(2, 20)}</figcaption></figure>",
            lambda: f"<p>{self._own(1, 8)}</p>",
            lambda: f"<p>{self._link(self._own(1, 12))}</p>",
        ]
        return self.choice(rare_builders)() if self._happens(0.4) else self._paragraph()

    def _interruption(self) -> str:
        """Generate boilerplate identifiable by its markup, which is required when it appears inside the article."""
        category = self.choice(
            [
                "advert",
                "advert",
                "notice",
                "notice",
                "menu",
                "sidebar",
                "vague",
                "footer",
            ]
        )
        attrs = self._name(category, source="class" if category == "vague" else None)
        tag = self.choice(
            [
                "aside",
                "aside",
                "footer",
                "footer",
                "form",
                "form",
                "nav",
                "nav",
                "dialog",
                "menu",
            ]
        )
        wrapper = self.choice(["div", "div", "div", "section"]), attrs
        max_words = 30 if category == "vague" else self.choice([15, 40, 300])
        inner = self._some(
            self._menu if self._happens(0.35) else lambda: self._blurb(max_words), 1, 2
        )
        if self._happens(0.3):
            wrapper = (self.choice(["div", "div", "p"]), attrs)
            inner = self._text(1, max_words, self._happens(0.3))
        return self._tag(*self.choice([wrapper, wrapper, (tag, "")]), inner)

    def _frame(self) -> str:
        """Generate a boilerplate element for a page with no article."""
        attrs = self._name(
            self.choice(["advert", "footer", "notice", "sidebar"]), source="class"
        )
        wrapper = self.choice(
            [("div", attrs), ("div", attrs), ("footer", ""), ("aside", "")]
        )
        element = self._tag(*wrapper, self._text(2, 200, self._happens(0.3)))
        return self.choice([element, element, self._tag("nav", "", self._menu())])

    def _leading(self) -> str:
        def build_header() -> str:
            brand = self._tag(self.choice(["h1", "div", "p"]), "", self._text(1, 3))
            inner = brand + self._some(self._blurb, 0, 1) + self._some(self._menu, 0, 1)
            return self._tag(
                *self.choice([("header", ""), ("div", self._name("header"))]), inner
            )

        return self.choice(
            [
                build_header,
                build_header,
                self._interruption,
                self._interruption,
                self._menu,
                self._unnamed,
            ]
        )()

    def _trailing(self) -> str:
        def build_teasers() -> str:
            tag = self.choice(["article", "div"])
            template = self._tag(tag, "", f"<h3>{self._link('{}')}</h3>{{}}")
            return self._some(
                lambda: template.format(self._text(3, 9), self._text(5, 25)), 1, 3
            )

        def build_disclaimer() -> str:
            return self._tag(
                self.choice(["div", ""]),
                "",
                f"<p>{self._text(4, 60, self.randint(1, 3))}</p>",
            )

        builders = [
            build_teasers,
            build_disclaimer,
            self._comments,
            self._interruption,
            self._menu,
            self._unnamed,
        ]
        return self.choices(builders, [1, 2, 3, 4, 1, 2])[0]()

    def _unnamed(self) -> str:
        """Generate boilerplate with no identifying markup. It can only be long if the article has a landmark tag."""
        max_words = 400 if self._container in ("article", "main") else 15
        tag = self.choice(["div", "div", "p", "article"])
        inner = self._some(self._menu, 0, 1) + self._tag(
            tag, "", self._text(2, 15 if tag == "article" else max_words)
        )
        return self._tag(
            self.choice(["div", "div", ""]), self.choice(["", self._name()]), inner
        )

    def _comments(self, is_inside: bool = False) -> str:
        tag = self.choice(["article", "div", "li", ""])
        attrs = self.choice(["", self._name("comments", source="class")])
        byline = self.choice(
            ["<b>{}</b>", "<h4>{}</h4>", "<div><a href=x>{}</a></div>", ""]
        )
        posts = self._some(
            lambda: self._tag(
                tag, attrs, byline.format(self._text(1, 3)) + self._blurb(400)
            ),
            1,
            4,
        )
        attr_options = [self._name("comments")] * 6 + [self._name("vague")] * bool(
            tag and attrs
        )
        attr_options += (
            [""]
            * 3
            * (
                tag == self._container == "article"
                and not is_inside
                or bool(tag and attrs)
            )
        )
        heading = f"<h3>{self._text(1, 3)}</h3>" * self._happens(0.5)
        return self._tag(
            self.choice(["div", "section"]), self.choice(attr_options), heading + posts
        )

    def _menu(self) -> str:
        if self._happens(0.2):
            return f"<div>{' '.join(self._link(self._text(1, 2)) for _ in range(self.randint(3, 8)))}</div>"
        max_words = self.choice([3, 3, 3, 9])
        return f"<ul>{self._some(lambda: f'<li>{self._link(self._text(1, max_words))}', 3, 6)}</ul>"

    def _blurb(self, max_words: int = 40) -> str:
        return f"<p>{self._text(2, max_words, self._happens(0.2))}</p>"

    def _name(self, *categories: str, source: str | None = None) -> str:
        """Generate a class or id attribute with one word per category, often followed by a filler word."""
        words = list(map(self._word, categories))
        source = source or self.choice(["class", "class", "id"])
        words += self.sample(
            LAYOUT_WORDS + _OTHER_WORDS * (source == "class"),
            not words or self._happens(0.5),
        )
        return f" {source}='{'-'.join(words)}'"

    def _word(self, category: str) -> str:
        return self.choice(NAME_CATEGORIES[category])

    def _own(self, min_words: int, max_words: int) -> str:
        n_boilerplate = self._happens(0.04) * self.randint(
            1, 1 + (self._container == "article")
        )
        self.lines.append(self._text(min_words, max_words, n_boilerplate))
        return self.lines[-1]

    def _text(self, min_words: int, max_words: int, n_boilerplate: int = 0) -> str:
        """Generate placeholder text that is unique on the page. Lengths are log-uniform, favouring short texts."""
        n_words = round(min_words * (max_words / min_words) ** self.random())
        return " ".join(
            [
                f"t{next(self._serial)}",
                *["word"] * (n_words - 1),
                *self.sample(BOILERPLATE_PHRASES, n_boilerplate),
            ]
        )

    def _some(self, builder: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(builder() for _ in range(self.randint(min_count, max_count)))

    def _happens(self, probability: float) -> bool:
        return self.random() < probability

    @staticmethod
    def _link(text: str) -> str:
        return f"<a href=x>{text}</a>"

    @staticmethod
    def _tag(tag: str, attrs: str, inner: str) -> str:
        return f"<{tag}{attrs}>{inner}</{tag}>" if tag else inner
