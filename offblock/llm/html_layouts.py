"""Generate labelled synthetic training pages by placing crawled text in random layouts.

Crawled pages are unlabelled, and training on those with explicit article markup does not transfer
to those without it. Synthetic pages range from fully named sections to unnamed containers and
tables, so the labeller must also learn from order, nesting, length and links.
"""

import random
from collections.abc import Sequence
from html import escape
from typing import NamedTuple

from offblock.llm.html_blocks import PART_NAMES

_SEMANTIC_TAGS = {
    "article": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
}
# Typical phrases for each page section.
_BOILERPLATE_PHRASES = {
    "footer": ["©", "Copyright", "All rights reserved.", "Privacy Terms Contact"],
    "notice": ["We use cookies.", "Accept cookies", "Please enable JavaScript."],
    "advert": ["Advertisement", "Sponsored", "Share this"],
    "sidebar": ["Related", "Most read", "Read more"],
    "comments": ["Comments", "Reply", "says:", "wrote:"],
    "form": ["Subscribe", "Search", "Sign in"],
}
_FALLBACK_TEXT = (
    "The river rose through the night, and by morning the lower fields lay in water."
)


class HtmlFragment(NamedTuple):
    """HTML markup with one label per block, true for article content."""

    html: str
    labels: list[bool]


def _build_element(
    tag: str, *children: HtmlFragment, attributes: str = ""
) -> HtmlFragment:
    inner_html = "".join(child.html for child in children)
    labels = [label for child in children for label in child.labels]
    return HtmlFragment(f"<{tag}{attributes}>{inner_html}</{tag}>", labels)


class SyntheticPageGenerator:
    """Generates labelled pages with random layouts from the given texts."""

    def __init__(self, texts: Sequence[str], seed: int = 0):
        self._random = random.Random(seed)
        self._words = " ".join(texts or [_FALLBACK_TEXT] * 20).split()
        self._named_share = self._semantic_share = 1.0

    def page(self) -> HtmlFragment:
        """Generate the next labelled page."""
        self._named_share = self._random.choice([1.0, 1.0, 0.6, 0.0])
        self._semantic_share = self._random.choice([1.0, 0.5, 0.0])
        if self._chance(0.08):
            return _build_element(
                self._random.choice(["body", "html"]), self._article()
            )
        top_sections = self._some(
            header=0.7, notice=0.35, menu=0.7, advert=0.4, form=0.15
        )
        side_sections = self._some(sidebar=0.25, menu=0.15, advert=0.15)
        bottom_sections = self._some(
            comments=0.5, sidebar=0.5, advert=0.3, form=0.3, menu=0.15
        )
        content = [*side_sections, *self._some(article=0.94), *bottom_sections]
        if self._chance(0.12):
            content = [
                _build_element(
                    "table",
                    _build_element(
                        "tr", *(_build_element("td", section) for section in content)
                    ),
                )
            ]
        elif self._chance(0.4):
            # A layout wrapper may be named after its sidebar even though it contains the article.
            kind = "sidebar" if self._chance(0.2) else "article"
            is_named = self._named_share == 1
            content = [
                (
                    self._part(kind, *content)
                    if is_named
                    else _build_element("div", *content)
                )
            ]
        return _build_element(
            "body", *top_sections, *content, *self._some(footer=0.9, notice=0.15)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _some(self, **probabilities: float) -> list[HtmlFragment]:
        builders = {
            "article": self._article,
            "menu": self._menu,
            "header": self._header,
            "footer": self._footer,
            "sidebar": self._sidebar,
            "notice": self._notice,
            "advert": self._advert,
            "form": self._form,
            "comments": self._comments,
        }
        sections = [
            builders[kind]()
            for kind, probability in probabilities.items()
            if self._chance(probability)
        ]
        return (
            self._random.sample(sections, len(sections))
            if self._chance(0.5)
            else sections
        )

    def _part(self, kind: str, *children: HtmlFragment) -> HtmlFragment:
        """Wrap a page section in a container, sometimes identified by a semantic tag or class."""
        if not self._chance(self._named_share):
            return _build_element("div", *children)
        if kind in _SEMANTIC_TAGS and self._chance(self._semantic_share):
            return _build_element(self._random.choice(_SEMANTIC_TAGS[kind]), *children)
        names = self._random.sample(PART_NAMES[kind], self._random.choice([1, 1, 2]))
        if self._chance(0.1):
            names.append(self._random.choice(PART_NAMES["article"]))
        tag = self._random.choice(["div", "div", "section"])
        return _build_element(tag, *children, attributes=f' class="{"-".join(names)}"')

    def _text(
        self, max_words: int, kind: str = "", linked: float = 0.0
    ) -> HtmlFragment:
        """Build a block from up to ``max_words`` sampled words, with link density ``linked``."""
        num_words = self._random.randint(
            1, max_words if self._chance(0.8) else min(max_words, 6)
        )
        start = self._random.randrange(max(1, len(self._words) - num_words))
        words = [escape(word) for word in self._words[start : start + num_words]]
        if kind in _BOILERPLATE_PHRASES and self._chance(0.4):
            words.insert(0, self._random.choice(_BOILERPLATE_PHRASES[kind]))
        link_end = round(len(words) * linked)
        return HtmlFragment(
            f"<a>{' '.join(words[:link_end])}</a> {' '.join(words[link_end:])}",
            [kind == "article"],
        )

    def _loose_text(self, max_words: int, kind: str) -> HtmlFragment:
        text = self._text(max_words, kind, self._random.choice([0, 0, 0.3, 1]))
        return _build_element("p", text) if self._chance(0.5) else text

    def _links(self, max_words: int) -> HtmlFragment:
        if self._chance(0.25):
            return _build_element("div", self._text(4 * max_words, linked=1))
        items = (
            _build_element("li", self._text(max_words, linked=1))
            for _ in self._times(1, 7)
        )
        return _build_element("ul", *items)

    def _heading(self, kind: str) -> HtmlFragment:
        return _build_element(
            self._random.choice(["h2", "h2", "h3", "h4", "h5"]), self._text(8, kind)
        )

    def _menu(self) -> HtmlFragment:
        return self._part("menu", self._links(2))

    def _header(self) -> HtmlFragment:
        tag = self._random.choice(["h1", "div", "p", "h2"])
        brand = _build_element(tag, self._text(6, linked=self._random.choice([0, 1])))
        tagline = [_build_element("p", self._text(15))] * self._chance(0.3)
        return self._part("header", brand, *tagline, *self._some(menu=0.6, form=0.2))

    def _footer(self) -> HtmlFragment:
        extra_text = [_build_element("p", self._text(40, "footer"))] * self._chance(0.3)
        return self._part(
            "footer", *self._some(menu=0.3), self._loose_text(40, "footer"), *extra_text
        )

    def _notice(self) -> HtmlFragment:
        button = [_build_element("button", self._text(2))] * self._chance(0.5)
        return self._part("notice", self._loose_text(50, "notice"), *button)

    def _advert(self) -> HtmlFragment:
        return self._part("advert", self._loose_text(40, "advert"))

    def _form(self) -> HtmlFragment:
        tags = self._random.sample(["p", "label", "option", "h3"], 2)
        fields = (_build_element(tag, self._text(12, "form")) for tag in tags)
        return self._part(
            "form", *fields, _build_element("button", self._text(2, "form"))
        )

    def _sidebar(self) -> HtmlFragment:
        teasers = [self._loose_text(60, "sidebar")]
        if self._named_share == 1 and self._chance(0.3):
            teasers = [self._part("article", self._heading("sidebar"), *teasers)]
        body = self._random.choice(
            [teasers, [self._links(8)], [*teasers, self._links(8)]]
        )
        return self._part(
            "sidebar", *[self._heading("sidebar")] * self._chance(0.7), *body
        )

    def _comments(self) -> HtmlFragment:
        container_tags = (
            ["div", "li", "article"] if self._named_share == 1 else ["div", "li"]
        )
        container_tag = self._random.choice(container_tags)
        is_named = self._chance(0.5)
        has_author = self._named_share < 1 or self._chance(0.6)
        entries = []
        for _ in self._times(1, 5):
            entry = [_build_element("div", self._text(3, "comments"))] * has_author
            entry.append(
                _build_element("p", self._text(90))
                if self._chance(0.7)
                else self._text(90)
            )
            entries.append(
                self._part("comments", *entry)
                if is_named
                else _build_element(container_tag, *entry)
            )
        return self._part(
            "comments", *[self._heading("comments")] * self._chance(0.7), *entries
        )

    def _passage(self, paragraph_tag: str) -> HtmlFragment:
        """Generate one article body element, such as a heading, list, table or paragraph."""
        draw = self._random.random()
        if draw < 0.07:
            return self._heading("article")
        if draw < 0.17:
            container_tag, item_tag = self._random.choice(
                [
                    ("ul", "li"),
                    ("ol", "li"),
                    ("dl", "dd"),
                    ("dl", "dt"),
                    ("tr", "td"),
                    ("tr", "th"),
                ]
            )
            items = (
                _build_element(item_tag, self._text(30, "article"))
                for _ in self._times(1, 4)
            )
            container = _build_element(container_tag, *items)
            return (
                _build_element("table", container)
                if container_tag == "tr"
                else container
            )
        text = self._text(150, "article", self._random.random() ** 8)
        if draw < 0.25:
            tag = self._random.choice(["blockquote", "pre", "section", "figcaption"])
            return _build_element(
                tag, _build_element("p", text) if self._chance(0.4) else text
            )
        if paragraph_tag == "br":
            return HtmlFragment(f"{text.html}<br>", text.labels)
        return _build_element(paragraph_tag, text)

    def _inserts(self, **probabilities: float) -> list[HtmlFragment]:
        """Generate in-article boilerplate, distinguishable only by its tag or class names."""
        original_share, self._named_share = self._named_share, 1.0
        sections = self._some(**probabilities) if original_share else []
        self._named_share = original_share
        return sections

    def _article(self) -> HtmlFragment:
        paragraph_tag = self._random.choice(["p", "p", "p", "p", "div", "br"])
        body = []
        for _ in self._times(1, self._random.choice([2, 8, 20])):
            body.append(self._passage(paragraph_tag))
            body += self._inserts(advert=0.06, sidebar=0.02, notice=0.02, form=0.01)
        if self._chance(0.25):
            body = [self._part("article", *body)]
        title = self._text(14, "article", linked=self._chance(0.08))
        title = _build_element(self._random.choice(["h1", "h1", "h2"]), title)
        if self._named_share == 1 and self._chance(0.2):
            title = _build_element("header", title)
        boilerplate = self._inserts(menu=0.12, footer=0.12, comments=0.15, form=0.05)
        content = [*[title] * self._chance(0.85), *body, *boilerplate]
        if not self._named_share and self._chance(0.3):
            return _build_element("span", *content)
        return self._part("article", *content)
