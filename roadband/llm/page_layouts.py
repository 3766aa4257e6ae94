"""Generate synthetic labelled pages for training a content extractor without hand-labelled data.

Articles are embedded in random page layouts, from semantic HTML5 to nested ``div`` elements without class names, and
surrounded by typical boilerplate. The labels are therefore known by construction. As on real pages, class names are
sometimes misleading: an article's own blocks, sections and wrappers may use words that normally indicate boilerplate.
"""

import random
from collections.abc import Iterator

from roadband.llm.dom import AMBIGUOUS_HINT_WORDS, HINT_WORDS

# Tags used for each kind of boilerplate on pages with semantic markup.
BOILERPLATE_TAGS = {
    "menu": ("nav", "header", "footer"),
    "aside": ("aside",),
    "comment": ("section",),
}
FILLER_WORDS = "some words of a longer clause, and the rest of this sentence.".split()
NON_PARAGRAPH_BLOCKS = (
    "h2",
    "h2",
    "h3",
    "h3",
    "pre",
    "blockquote",
    "div div pre",
    "figure figcaption",
    "dl dd",
    "div h2",
)
NEUTRAL_CLASS_NAMES = "", "", "row", "col", "wrap", "container", "inner", "box", "page"


def generate_labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs. The text is filler, since the extractor does not use the words themselves."""
    rng = random.Random(seed)
    for _ in range(count):
        layout = _LayoutGenerator(rng)
        yield layout.page(), "\n".join(layout.main_text)


class _LayoutGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.random = rng
        self.is_semantic, self.is_named = rng.choice(
            [(True, True), (True, True), (False, True), (False, False)]
        )
        self.is_named_throughout = self.is_named and self.chance(0.6)
        # Without semantic tags or class names, only text length distinguishes an article from boilerplate.
        self.paragraph_words = rng.choice(
            [3, 15, 40, 100] if self.is_named else [60, 100]
        )
        self.main_text: list[str] = []

    def page(self) -> str:
        return self.random.choices(
            [self.bare_page, self.article, self.full_page], [3, 2, 15]
        )[0]()

    def bare_page(self) -> str:
        """Generate a page with no boilerplate and a small amount of main text, which may be very short."""
        paragraph_tag = self.random.choice(["p", "p", "div", "br"])
        mean_words = self.random.choice([1, 5, 20])
        body = self.wrapped(
            "".join(
                self.content(paragraph_tag, self.length(mean_words))
                for _ in range(self.length(1))
            )
        )
        return self.random.choice(
            [body, f"<body>{body}</body>", f"<body><article>{body}</article></body>"]
        )

    def full_page(self) -> str:
        header = self.some(
            [self.menu, self.menu, self.notice, self.advert, self.form], 0.5
        )
        main_column = self.some([self.menu, self.advert], 0.2) + (
            self.article() if self.chance(0.97) else ""
        )
        main_column += self.some(
            [self.teasers, self.advert, self.comments, self.form], 0.4
        )
        main_column = (
            self.element("main", "", main_column)
            if self.is_semantic and self.chance(0.4)
            else self.wrapped(main_column)
        )
        columns = [main_column, self.some([self.teasers], 0.6)]
        self.random.shuffle(columns)
        content_area = self.wrapped("".join(columns))
        if self.is_named and self.chance(0.15):
            content_area = self.element(
                "div",
                self.random.choice(["content has-sidebar", "main content", "content"]),
                content_area,
            )
        if not self.is_semantic and self.chance(0.15):
            content_area = f"<table><tr>{''.join(f'<td>{part}</td>' for part in columns)}</tr></table>"
        if self.main_text and self.chance(0.08):
            content_area = self.element(
                "div", f"{self.name('content')}-{self.name('aside')}-wrap", content_area
            )
        body = self.wrapped(
            header
            + content_area
            + self.some([self.footer, self.notice, self.hidden], 0.6)
        )
        if self.main_text and self.chance(0.05):
            body = self.element("form", "", body)
        return f"<html><head></head><body>{body}</body></html>"

    def article(self) -> str:
        title_tag = self.random.choice(["h1", "h1", "h1", "h2"])
        title = (
            self.content(title_tag, self.random.randint(1, 12))
            if self.chance(0.85)
            else ""
        )
        if self.is_named and self.chance(0.25):
            title += self.element(
                self.random.choice(["div", "p"]), self.name("byline"), self.words(5)
            )
        if title and self.is_semantic and self.chance(0.2):
            title = self.element(
                "header", self.random.choice(["", "entry-header"]), title
            )
        paragraph_tags = self.random.choices(
            ["p", "div", "br", "div p", "ul li"], [8, 1, 1, 1, 1]
        )[0]
        paragraph_count = self.random.choice(
            [1, 1, 2, 3, 4, 6, 8, 14, 40] if self.is_named else [4, 6, 10]
        )
        sections = [
            "".join(self.passage(paragraph_tags) for _ in range(paragraph_count))
        ]
        if self.chance(0.3):
            tag = "section" if self.is_semantic and self.chance(0.8) else "div"
            sections = (
                [self.element(tag, self.misleading_name(0.4), sections[0])]
                if self.chance(0.6)
                else sections
            )
            sections += [
                self.section(tag, paragraph_tags)
                for _ in range(self.random.randint(1, 3))
            ]
        body = "".join(sections)
        if self.chance(0.3):
            body = self.element("div", self.name("content"), body)
        if self.is_named:
            body += self.some(
                [self.menu, self.comments, self.teasers, self.notice], 0.12, named=True
            )
        if self.is_semantic:
            tag = self.random.choice(["article", "article", "article", "main"])
            return self.element(
                tag, self.name("content") if self.chance(0.3) else "", title + body
            )
        return self.element(
            "div",
            self.name("content") if paragraph_count < 3 or self.chance(0.7) else "",
            title + body,
        )

    def section(self, tag: str, paragraph_tags: str) -> str:
        heading = self.content("h2", self.length(3)) if self.chance(0.7) else ""
        passages = "".join(
            self.passage(paragraph_tags) for _ in range(self.random.randint(1, 3))
        )
        return self.element(
            tag,
            self.misleading_name(0.4),
            self.wrapped(heading + self.wrapped(passages)),
        )

    def passage(self, paragraph_tags: str) -> str:
        """Generate a paragraph nested in ``paragraph_tags``, sometimes followed by other content or boilerplate."""
        html = self.nested(paragraph_tags, self.length(self.paragraph_words))
        is_list = paragraph_tags == "ul li"
        if self.chance(0.6 if is_list else 0.15):
            html += self.nested(
                self.random.choice(NON_PARAGRAPH_BLOCKS), self.length(6)
            )
        if self.chance(0.6 if is_list else 0.05):
            items = "".join(self.content("li", self.length(8)) for _ in range(3))
            html += self.element("ul", self.misleading_name(0.15), items)
        if self.chance(0.03):
            rows = (
                self.content("td", self.length(2)) + self.content("td", self.length(2))
                for _ in range(3)
            )
            html += self.element(
                "table",
                self.misleading_name(0.15),
                "".join(f"<tr>{row}</tr>" for row in rows),
            )
        if self.chance(0.03):
            html += self.element("blockquote", "", self.content("p", self.length(20)))
        if self.is_named:
            html += self.some(
                [self.advert, self.notice, self.teasers, self.form, self.hidden],
                0.03,
                named=True,
            )
        return html

    def nested(self, tags: str, word_count: int) -> str:
        outer_tag, _, inner_tags = tags.partition(" ")
        return (
            self.element(outer_tag, "", self.nested(inner_tags, word_count))
            if inner_tags
            else self.content(outer_tag, word_count)
        )

    def content(self, tag: str, word_count: int) -> str:
        parts = [self.words(word_count)]
        if self.chance(0.2):
            parts += [self.words(3), self.words(self.length(word_count))]
        self.main_text.append(" ".join(parts))
        text = (
            f"{parts[0]} <a>{parts[1]}</a> {parts[2]}" if len(parts) > 1 else parts[0]
        )
        if self.is_named and tag != "br" and len(parts) == 1 and self.chance(0.04):
            text = f"<a>{text}</a>"
        class_name = self.misleading_name(0.25 if tag in ("h2", "h3") else 0.05)
        return f"{text}<br>" if tag == "br" else self.element(tag, class_name, text)

    def menu(self, named: bool = False) -> str:
        heading = (
            self.element(self.random.choice(["h1", "div", "p"]), "", self.words(4))
            if self.chance(0.3)
            else ""
        )
        return self.clutter("menu", ("" if named else heading) + self.links(2), named)

    def footer(self, named: bool = False) -> str:
        return self.clutter(
            "menu", self.remark(14) + (self.links(2) if self.chance(0.4) else ""), named
        )

    def teasers(self, named: bool = False) -> str:
        teaser = self.element("h3", "", f"<a>{self.words(6)}</a>") + self.remark(20)
        teaser = self.element(
            "article" if self.is_semantic and self.chance(0.3) else "div", "", teaser
        )
        body = self.random.choice(
            [self.links(6), teaser * 2, teaser * 4, self.remark(30) + self.links(3)]
        )
        return self.clutter(
            "aside", self.element("h3", "", self.words(2)) + body, named
        )

    def comments(self, named: bool = False) -> str:
        tag = self.random.choice(
            ["div", "li", "article" if self.is_semantic else "div"]
        )
        mean_words = self.random.choice([10, 40, 120]) if self.is_named else 15

        def generate_comment() -> str:
            author = (
                self.element("div", "", f"<a>{self.words(2)}</a>")
                if self.chance(0.7)
                else ""
            )
            text = self.element(
                "p",
                self.name("content") if self.chance(0.2) else "",
                self.words(self.length(mean_words)),
            )
            return self.element(
                tag, self.name("comment") if self.chance(0.6) else "", author + text
            )

        thread = "".join(generate_comment() for _ in range(self.random.randint(1, 5)))
        return self.clutter(
            "comment",
            self.element("h3", "", self.words(2)) + thread,
            named or self.is_named,
        )

    def advert(self, named: bool = False) -> str:
        return self.clutter(
            "advert",
            self.random.choice([self.remark(14), f"<a>{self.words(8)}</a>"]),
            named,
        )

    def notice(self, named: bool = False) -> str:
        return self.clutter(
            "notice",
            self.remark(18) + self.random.choice(["", "<button>ok</button>"]),
            named,
        )

    def form(self, named: bool = False) -> str:
        return f"<form>{self.remark(8)}<label>{self.words(2)}</label><input><button>{self.words(1)}</button></form>"

    def hidden(self, named: bool = False) -> str:
        return f"<div hidden>{self.remark(30)}</div>"

    def clutter(self, kind: str, inner_html: str, named: bool) -> str:
        if self.is_semantic and kind in BOILERPLATE_TAGS and self.chance(0.7):
            class_name = (
                self.name(kind) if kind == "comment" or self.chance(0.3) else ""
            )
            return self.element(
                self.random.choice(BOILERPLATE_TAGS[kind]), class_name, inner_html
            )
        class_name = (
            self.name(kind)
            if named or self.is_named_throughout or self.chance(0.5)
            else ""
        )
        if class_name and self.chance(0.15):
            class_name = f"{self.name('content')}-{class_name}"
        is_paragraph = (
            "<" not in inner_html
            and class_name in HINT_WORDS[kind].split()
            and self.chance(0.4)
        )
        return self.element("p" if is_paragraph else "div", class_name, inner_html)

    def links(self, mean_words: int) -> str:
        links = [
            f"<a>{self.words(self.length(mean_words))}</a>"
            for _ in range(self.random.randint(2, 6))
        ]
        return (
            self.element("ul", "", "".join(f"<li>{link}" for link in links))
            if self.chance(0.6)
            else " ".join(links)
        )

    def remark(self, mean_words: int) -> str:
        text = self.words(self.length(mean_words))
        return self.element("p", "", text) if self.chance(0.5) else text

    def some(self, builders: list, probability: float, named: bool = False) -> str:
        return "".join(build(named) for build in builders if self.chance(probability))

    def wrapped(self, inner_html: str) -> str:
        while self.chance(0.35):
            inner_html = self.element(
                "div", self.random.choice(NEUTRAL_CLASS_NAMES), inner_html
            )
        return inner_html

    def element(self, tag: str, class_name: str, inner_html: str) -> str:
        return (
            f'<{tag} class="{class_name}">{inner_html}</{tag}>'
            if class_name
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def name(self, kind: str) -> str:
        hint_words = (
            AMBIGUOUS_HINT_WORDS[kind]
            if kind in AMBIGUOUS_HINT_WORDS and self.chance(0.25)
            else HINT_WORDS[kind]
        )
        return self.random.choice(hint_words.split()) if self.is_named else ""

    def misleading_name(self, probability: float) -> str:
        hint_words = " ".join(AMBIGUOUS_HINT_WORDS.values()).split()
        return self.random.choice(hint_words) if self.chance(probability) else ""

    def words(self, count: int) -> str:
        """Generate ``count`` filler words. The first is a random hex token so that blocks on a page are distinct."""
        filler = self.random.choices(FILLER_WORDS, k=count - 1)
        return " ".join([f"{self.random.getrandbits(20):x}", *filler])

    def length(self, mean: int) -> int:
        return 1 + int(self.random.expovariate(1 / mean))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
