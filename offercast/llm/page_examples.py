"""Generate training pages for the block labeller without manual annotation.

Pages with an ``<article>`` element are labelled from their markup. Their words are also reused in
many synthetic layouts, with and without semantic tags and class names, so that the labeller
generalises to pages with no semantic markup.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

from offercast.llm.html_blocks import Block, Element, parse_leaf_blocks


class BoilerplateSpec(NamedTuple):
    tag: str
    names: str
    phrases: str


# Boilerplate types, each with its semantic tag, common class or id names, and stock phrases.
BOILERPLATE = {
    "menu": BoilerplateSpec(
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar",
        "Home|Menu|Skip to content|Next page|About us",
    ),
    "header": BoilerplateSpec(
        "header", "masthead topbar banner logo branding", "Welcome to|Sign in"
    ),
    "footer": BoilerplateSpec(
        "footer",
        "footer foot copyright legal colophon contentinfo",
        "Copyright|©|Privacy policy|Terms of use|Contact us|Powered by",
    ),
    "sidebar": BoilerplateSpec(
        "aside",
        "sidebar side aside widget related recommended popular trending complementary share social",
        "Related articles|Most read|Share this|Read more|You may also like|Follow us on",
    ),
    "notice": BoilerplateSpec(
        "dialog",
        "cookie cookies consent gdpr notice notification alert dialog popup modal overlay hidden",
        "We use cookies to|This site uses cookies.|Accept all|Please enable JavaScript",
    ),
    "advert": BoilerplateSpec(
        "aside",
        "ad ads advert adverts advertisement advertising sponsor sponsored promo",
        "Advertisement|Sponsored|Buy now|Special offer",
    ),
    "form": BoilerplateSpec(
        "form",
        "newsletter subscribe signup login search",
        "Subscribe to our newsletter|Your email|Search|Sign up for",
    ),
    "comments": BoilerplateSpec(
        "section",
        "comment comments reply replies responses discussion",
        "Comments|Leave a reply|Reply|Posted by|says:|wrote:",
    ),
}
ARTICLE_NAMES = "article content main post entry story text body".split()
GENERIC_NAMES = "container wrapper wrap row col inner box block page layout site item content".split()
# On a page wrapper, a boilerplate name after one of these only describes the page ("has-sidebar").
QUALIFIERS = "has no with without show is layout template category tag".split()
# Tags and class names for inline elements within a sentence, both content and boilerplate.
INLINE_TAGS = "span span span a a em strong code ins small".split()
INLINE_NAMES = (
    "highlight link term name date ref note keyword comment search legal".split()
)
INLINE_BOILERPLATE_NAMES = [*BOILERPLATE["advert"].names.split(), "hidden"]

BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "dialog"}
BOILERPLATE_NAMES = {
    name for spec in BOILERPLATE.values() for name in spec.names.split()
}
# Private-use character that marks the article's leaf blocks in a synthetic page.
MARKER_CHAR = chr(0xE000)


class LabelledPage(NamedTuple):
    """Page blocks and their labels: 1 for main text, 0 for anything else, None if unknown."""

    blocks: list[Block]
    labels: list[int | None]


def label_from_markup(html: str) -> LabelledPage:
    """Infer block labels from a page's markup. Without an article, no block is labelled 1."""
    blocks = parse_leaf_blocks(html)
    contexts = {None: _ElementContext()}
    labels = []
    for block in blocks:
        for element in block.element.path_after(contexts):
            contexts[element] = contexts[element.parent].enter(element)
        label = contexts[block.element].label
        labels.append(None if label and block.line.link_share >= 0.5 else label)
    return LabelledPage(blocks, labels)


def generate_synthetic_page(words: Sequence[str], seed: int) -> LabelledPage:
    """Generate a labelled page with a random layout and text spans sampled from ``words``."""
    blocks = parse_leaf_blocks(_SiteLayout(words, Random(seed)).page())
    clean_blocks = [
        block._replace(raw_text=block.raw_text.replace(MARKER_CHAR, ""))
        for block in blocks
    ]
    return LabelledPage(
        clean_blocks, [int(MARKER_CHAR in block.raw_text) for block in blocks]
    )


class _ElementContext(NamedTuple):
    """Context derived from an element's DOM path. ``label`` applies to the text directly in it."""

    in_article: bool = False
    in_furniture: bool = False
    label: int | None = 0

    def enter(self, element: Element) -> _ElementContext:
        """Return the context for a child element.

        Within an article, only elements between the article and a block can exclude that block.
        Articles nested in boilerplate, and elements with unrecognised names inside an article,
        are ambiguous and left unlabelled.
        """
        has_boilerplate_name = not BOILERPLATE_NAMES.isdisjoint(element.names)
        is_boilerplate = (
            element.tag in BOILERPLATE_TAGS or has_boilerplate_name
        ) and not element.is_frame
        if not self.in_article:
            in_boilerplate = self.in_furniture or is_boilerplate
            if element.tag != "article":
                return _ElementContext(False, in_boilerplate, 0)
            return _ElementContext(True, in_boilerplate, None if in_boilerplate else 1)
        if self.label == 0 or (is_boilerplate and not element.is_inline):
            return self._replace(label=0)
        inherits_label = element.is_frame or not (
            element.names or element.tag == "article"
        )
        return self if inherits_label else self._replace(label=None)


class _SiteLayout:
    """Random page generator with per-site probabilities of using semantic tags and class names."""

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words = words
        self._random = rng
        self._one_of = rng.choice
        styles = [(1, 0.3), (1, 1), (0, 1), (0, 1), (0.5, 0.7), (0, 0)]
        self._tagged, self._named = self._one_of(styles)

    def page(self) -> str:
        middle = self._some("menu advert", 0.15) + self._framed(self._article())
        middle += self._some("comments", 0.5) + self._some("sidebar advert form", 0.2)
        middle = (
            self._wrap(middle, "main", ARTICLE_NAMES) if self._chance(0.5) else middle
        )
        middle = self._plain(
            self._some("sidebar", 0.25) + middle + self._some("sidebar", 0.4)
        )
        top = self._some("header menu", 0.75) + self._some("notice advert form", 0.3)
        bottom = self._some("footer", 0.85) + self._some("notice", 0.2)
        return self._framed(self._plain(top + self._framed(middle) + bottom))

    def _article(self) -> str:
        level = self._one_of("1111112")
        title = (
            f"<h{level}>{MARKER_CHAR}{self._text(2, 14)}</h{level}>"
            if self._chance(0.88)
            else ""
        )
        title = (
            self._wrap(title, "header", ["title", "headline"])
            if self._chance(0.2)
            else title
        )
        paragraph_template = self._one_of(
            ["<p>{}</p>"] * 8 + ["<div>{}</div>", "{}<br>"]
        )
        fragments = []
        for _ in range(self._one_of([1, 2, 3, 4, 6, 9, 14, 30])):
            fragments.append(self._passage(paragraph_template))
            if self._named and self._chance(0.1):
                inserted_kind = self._one_of(
                    ["advert", "sidebar", "sidebar", "form", "notice"]
                )
                fragments.append(self._part(inserted_kind, is_marked=True))
        body = self._plain("".join(fragments))
        if self._named and self._chance(0.2):
            appended_kind = self._one_of(["comments", "comments", "footer", "menu"])
            body += self._part(appended_kind, is_marked=True)
        names = (
            [f"post {self._description()}"]
            if title and self._chance(0.2)
            else ARTICLE_NAMES
        )
        return self._wrap(title + body, self._one_of(["article"] * 3 + ["main"]), names)

    def _framed(self, inner_html: str) -> str:
        """Randomly wrap a headline or article in an element that resembles boilerplate."""
        has_main_content = f"<h1>{MARKER_CHAR}" in inner_html or inner_html.startswith(
            "<article"
        )
        if not (has_main_content and self._chance(0.15)):
            return inner_html
        tag = self._one_of(["div", "div", "section", "form"])
        name = self._description() if tag != "form" or self._chance(0.3) else ""
        return f'<{tag} class="{name}">{inner_html}</{tag}>'

    def _description(self) -> str:
        return f"{self._one_of(QUALIFIERS)}-{self._one_of(sorted(BOILERPLATE_NAMES))}"

    def _inline(self) -> str:
        """Generate an inline element with a class name, usually followed by more paragraph text."""
        is_boilerplate = self._chance(0.5)
        tag = self._one_of(INLINE_TAGS)
        name = self._one_of(
            INLINE_BOILERPLATE_NAMES if is_boilerplate else INLINE_NAMES + [""] * 10
        )
        # Random one-off names teach the model that an unseen name does not imply boilerplate.
        name = name or "".join(self._random.choices(ascii_lowercase, k=6))
        text = ("" if is_boilerplate else MARKER_CHAR) + self._text(1, 8)
        tail = f" {MARKER_CHAR}{self._text(1, 30)}" if self._chance(0.8) else ""
        return f' <{tag} class="{name}" href="/">{text}</{tag}>{tail}'

    def _passage(self, paragraph_template: str) -> str:
        def render_items(tag: str, max_words: int) -> str:
            count = self._random.randint(2, 5)
            return "".join(
                f"<{tag}>{MARKER_CHAR}{self._text(1, max_words)}</{tag}>"
                for _ in range(count)
            )

        link = f" {self._link()} {self._text(3, 30)}" if self._chance(0.25) else ""
        prose = MARKER_CHAR + self._text(1, self._one_of([8, 40, 80, 160])) + link
        while self._named and self._chance(0.12):
            prose += self._inline()
        if self._named and self._chance(0.02):
            standalone_line = self._one_of(["{}<br>", "<p>{}</p>"]).format(
                self._inline()
            )
            return paragraph_template.format(prose) + standalone_line
        if self._chance(0.72):
            return paragraph_template.format(prose)
        level = self._one_of("234")
        return self._one_of(
            [
                f"<h{level}>{MARKER_CHAR}{self._text(1, 9)}</h{level}>{paragraph_template.format(prose)}"
            ]
            * 3
            + [f"<{tag}>{render_items('li', 20)}</{tag}>" for tag in ("ul", "ol")]
            + [f"<{tag}>{prose}</{tag}>" for tag in ("blockquote", "pre")]
            + [f"<{tag}><p>{prose}</p></{tag}>" for tag in ("blockquote", "section")]
            + [
                f"<table><tr>{render_items('th', 3)}</tr><tr>{render_items('td', 6)}</tr></table>"
            ]
            + [
                f"<figure><figcaption>{MARKER_CHAR}{self._text(3, 15)}</figcaption></figure>"
            ]
        )

    def _some(self, kinds: str, probability: float) -> str:
        selected_kinds = [kind for kind in kinds.split() if self._chance(probability)]
        self._random.shuffle(selected_kinds)
        return "".join(map(self._part, selected_kinds))

    def _part(self, kind: str, is_marked: bool = False) -> str:
        spec = BOILERPLATE[kind]

        def render_text(tags: str, max_words: int) -> str:
            phrase = self._one_of(spec.phrases.split("|")) if self._chance(0.4) else ""
            tag = self._one_of(tags.split())
            return (
                f"<{tag}>{phrase} {self._text(0 if phrase else 1, max_words)}</{tag}>"
            )

        def render_comment() -> str:
            author = render_text("div p b h4", 4) if self._chance(0.7) else ""
            reply = self._link() if self._chance(0.3) else ""
            text = author + self._plain(render_text("p p div", 90)) + reply
            return self._wrap(
                text, self._one_of(["article", "li", "div"]), ["comment", "item"]
            )

        if kind == "comments":
            inner_html = render_text("h2 h3", 3) if self._chance(0.7) else ""
            inner_html += "".join(
                render_comment() for _ in range(self._one_of([1, 2, 3, 5, 12]))
            )
        elif kind == "menu":
            inner_html = self._links()
        else:
            inner_html = render_text("h1 h2 h3 h4 div", 5) if self._chance(0.3) else ""
            inner_html += render_text("p div span", self._one_of([6, 15, 30, 70]))
            inner_html += (
                self._links()
                if self._chance(0.7 if kind == "sidebar" else 0.25)
                else ""
            )
        names = spec.names.split() + ["header"] * (3 if kind == "header" else 0)
        return self._wrap(self._plain(inner_html), spec.tag, names, is_marked)

    def _wrap(
        self, inner_html: str, tag: str, names: Sequence[str], is_marked: bool = False
    ) -> str:
        """Wrap HTML in an element. ``is_marked`` guarantees an identifying tag or class name."""
        tag = (
            tag
            if self._chance(self._tagged * 0.8)
            else self._one_of(["div"] * 6 + ["td"])
        )
        needs_name = is_marked and tag not in BOILERPLATE_TAGS
        name = self._one_of(names) if needs_name or self._chance(self._named) else ""
        if name and self._chance(0.3):
            name += f" {self._one_of(GENERIC_NAMES + ARTICLE_NAMES)}"
        element = f'<{tag} class="{name}">{inner_html}</{tag}>'
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _plain(self, inner_html: str) -> str:
        while self._chance(0.25):
            inner_html = self._wrap(
                inner_html, self._one_of(["div", "div", "section"]), GENERIC_NAMES
            )
        return inner_html

    def _links(self) -> str:
        links = [self._link() for _ in range(self._random.randint(1, 7))]
        if self._chance(0.6):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._one_of([" ", " | ", "<br>"]).join(links)

    def _link(self) -> str:
        return f'<a href="/">{self._text(1, self._one_of([1, 3, 8]))}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        return escape(
            " ".join(
                self._words[start : start + self._random.randint(min_words, max_words)]
            )
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
