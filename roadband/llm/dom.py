"""A lenient, linear-time HTML parser that builds a tree of block elements and text runs."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

# Elements that do not break a text block. Embedded elements stay within the block but get their own nodes.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd map mark meter nobr output picture progress"
    " q rb rp rt rtc ruby s samp slot small span strike strong sub sup time tt u var"
    " math annotation menclose mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt"
    " mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics"
    " circle clippath defs desc ellipse g line lineargradient mask path polygon polyline rect stop symbol text tspan"
    " use".split()
)
EMBEDDED_TAGS = frozenset("audio button canvas label object select svg video".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not parsed as markup and is never rendered as page text.
RAW_TAGS = "script style title textarea noscript template iframe".split()

# A start tag implicitly closes the nearest open element in the first set, unless one in the second set is nearer.
ROW_SCOPE = {"table"}
LIST_SCOPE = {"ul", "ol", "menu", "dl"}
IMPLIED_END_TAGS = {
    "li": ({"li"}, LIST_SCOPE),
    "dt": ({"dt", "dd"}, LIST_SCOPE),
    "dd": ({"dt", "dd"}, LIST_SCOPE),
    "tr": ({"tr"}, ROW_SCOPE),
    "td": ({"td", "th"}, ROW_SCOPE),
    "th": ({"td", "th"}, ROW_SCOPE),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p"}

# Keywords in class names, ids and roles, grouped by hint category.
HINT_WORDS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs contentinfo crumbs footer header masthead menu nav navbar navigation pager"
    " pagination tags toolbar topbar",
    "aside": "aside complementary sidebar teaser trending widget widgets",
    "advert": "ad ads adsbygoogle advert advertisement advertising outbrain promo promoted sponsor sponsored taboola",
    "notice": "consent cookie cookies copyright gdpr modal newsletter notice paywall popup share sharing signup"
    " subscribe",
    "comment": "comment commentlist comments disqus replies reply respond",
    "byline": "author byline dateline meta",
}

# Keywords that can indicate the same boilerplate categories, but are also used for article sections and styles.
AMBIGUOUS_HINT_WORDS = {
    "menu": "banner bar foot head links skip top",
    "aside": "more popular rail recommended related side",
    "advert": "affiliate banner offer promotion",
    "notice": "alert dialog disclaimer legal login notification overlay search social",
    "comment": "discussion feedback responses thread",
}
HINTS = (*HINT_WORDS, "doubtful", "hidden")
ADVERT_BIT, COMMENT_BIT, DOUBTFUL_BIT, HIDDEN_BIT = (
    1 << HINTS.index(hint) for hint in ("advert", "comment", "doubtful", "hidden")
)
HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}
HINT_BITS |= dict.fromkeys(
    " ".join(AMBIGUOUS_HINT_WORDS.values()).split(), DOUBTFUL_BIT
)
INLINE_HINTS = ADVERT_BIT | HIDDEN_BIT

TEXT_NODE = "#text"

# Each pattern can match to the end of the page, so unterminated markup never causes a rescan.
COMMENT_PATTERN = r"!--(?:-?>|.*?(?:--!?>|\Z))"
DECLARATION_PATTERN = r"[!?][^>]*+>?"
TAG_PATTERN = (
    r"""(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
)
MARKUP_PATTERN = re.compile(
    f"<(?:{COMMENT_PATTERN}|{DECLARATION_PATTERN}|{TAG_PATTERN})", re.DOTALL
)
RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
RAW_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]++|[A-Z]++")
# Modifier classes such as "has-sidebar", "category-social" and "text-center" do not identify the element's role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-zA-Z])(?:has|with|without|no|category|tag|text)[-_]\S*+"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{8,}+|\d*+)")


@dataclass
class DomForest:
    """Columnar storage for the nodes of multiple pages, in document order. Each page starts with its root (parent -1).

    A node is a block element, an inline element flagged as boilerplate, or a text run (``TEXT_NODE``). Text runs with
    the same ``block`` belong on the same line.
    """

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    hints: list[int] = field(default_factory=list)
    block: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add(
        self,
        parent: int,
        depth: int,
        tag: str,
        hints: int = 0,
        block: int = -1,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        self.parent.append(parent)
        self.depth.append(depth)
        self.tag.append(tag)
        self.hints.append(hints)
        self.block.append(block)
        self.text.append(text)
        self.link_chars.append(link_chars)
        return len(self.parent) - 1


def parse_pages(pages: list[str]) -> DomForest:
    forest = DomForest()
    for page in pages:
        _PageParser(forest).read(page)
    return forest


class _PageParser:
    """Parse one page and append its nodes to a forest.

    ``open`` is the stack of open (tag, node) pairs, and ``levels`` maps each tag to its positions in that stack.
    ``plain_inside`` counts the open inline tags at each stack level. ``named`` holds the (node, attributes) pairs of
    elements with hints that were opened since the last text node.
    """

    def __init__(self, forest: DomForest) -> None:
        self.forest = forest
        self.open = [("", forest.add(-1, 0, "html"))]
        self.levels: dict[str, list[int]] = defaultdict(list)
        self.plain_inside = [Counter()]
        self.named: list[tuple[int, str]] = []
        self.block = 0
        self.run: list[str] = []
        self.link_chars = 0
        self.in_link = False

    def read(self, page: str) -> None:
        pos = 0
        while match := MARKUP_PATTERN.search(page, pos):
            if match.start() > pos:
                self._text(page[pos : match.start()])
            pos = match.end()
            is_end_tag, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._close(tag)
            elif tag not in RAW_END_TAG_PATTERNS:
                self._open(tag, attributes)
            # Raw text elements can only self-close in XHTML, which is detected by the absence of an end tag.
            elif (
                not attributes.endswith("/")
                or RAW_TAG_PATTERNS[tag].search(page, pos)[1]
            ):
                pos = RAW_END_TAG_PATTERNS[tag].search(page, pos).end()
        self._text(page[pos:])
        self._end_run()

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(NUMERIC_CHAR_REF_PATTERN.sub(_clamp_char_ref, text))
        self.run.append(text)
        if self.in_link:
            self.link_chars += len(text)

    def _open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        hints = _extract_hint_bits(attributes) if attributes else 0
        if tag in INLINE_TAGS:
            self.in_link |= tag == "a"
            if not hints & INLINE_HINTS:
                self.plain_inside[-1][tag] += 1
                return
            self._end_run()
        elif tag in EMBEDDED_TAGS:
            self._end_run()
        else:
            self._end_block()
            self._end_implied(tag)
        if tag == "html" or (tag == "svg" and attributes.endswith("/")):
            return
        node = self.forest.add(self.open[-1][1], len(self.open), tag, hints)
        self.levels[tag].append(len(self.open))
        self.open.append((tag, node))
        self.plain_inside.append(Counter())
        if hints:
            self.named.append((node, attributes))

    def _close(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self.in_link &= tag != "a"
            if self.plain_inside[-1][tag]:
                self.plain_inside[-1][tag] -= 1
            elif self.open[-1][0] == tag:
                self._end_run()
                self._leave(len(self.open) - 1)
            return
        if tag in EMBEDDED_TAGS:
            self._end_run()
        else:
            self._end_block()
        if tag not in ("body", "html"):
            self._end_nearest({tag}, set())

    def _end_implied(self, tag: str) -> None:
        while (
            self.open[-1][0] in INLINE_TAGS
            or self.open[-1][0] == "p"
            or {tag, self.open[-1][0]} <= PARAGRAPH_TAGS
        ):
            self._leave(len(self.open) - 1)
        if tag in IMPLIED_END_TAGS:
            self._end_nearest(*IMPLIED_END_TAGS[tag])
        elif self.open[-1][0] == "head":
            self._leave(len(self.open) - 1)

    def _end_nearest(self, tags: set[str], scope: set[str]) -> None:
        if (level := self._nearest(tags)) > self._nearest(scope):
            self._leave(level)

    def _nearest(self, tags: set[str]) -> int:
        return max([0, *(self.levels[tag][-1] for tag in tags if self.levels[tag])])

    def _leave(self, level: int) -> None:
        if any(inline_counts["a"] for inline_counts in self.plain_inside[level:]):
            self.in_link = False
        for tag, _ in self.open[level:]:
            self.levels[tag].pop()
        del self.open[level:], self.plain_inside[level:]

    def _end_block(self) -> None:
        self._end_run()
        self.block += 1

    def _end_run(self) -> None:
        """Flush the buffered text run.

        A whitespace-only run matters only between two runs of the same block, so it is appended to the earlier one.
        """
        if not self.run:
            return
        text, forest = "".join(self.run), self.forest
        if text.strip():
            forest.add(
                self.open[-1][1],
                len(self.open),
                TEXT_NODE,
                0,
                self.block,
                text,
                self.link_chars,
            )
            if self.named:
                self._doubt_anchors(text)
        elif text and forest.block[-1] == self.block:
            forest.text[-1] += " "
        self.run, self.link_chars = [], 0

    def _doubt_anchors(self, text: str) -> None:
        """Treat an id that matches its heading text as ambiguous, since it may be an anchor naming the topic."""
        if self.open[-1][0] in HEADING_TAGS:
            heading_words = _split_name_words(text)
            for node, attributes in self.named:
                ids = [
                    value
                    for name, value in ATTRIBUTE_PATTERN.findall(attributes)
                    if name.lower() == "id"
                ]
                if (
                    ids
                    and _split_name_words(ids[0]) == heading_words
                    and not self.forest.hints[node] & COMMENT_BIT
                ):
                    self.forest.hints[node] = (
                        _extract_hint_bits(attributes, skipped="id") | DOUBTFUL_BIT
                    )
        self.named = []


def _split_name_words(name: str) -> list[str]:
    return [word.lower() for word in NAME_WORD_PATTERN.findall(name)]


def _extract_hint_bits(attributes: str, skipped: str = "") -> int:
    hints = 0
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if (
            name in ("class", "id", "role", "itemprop", "aria-label")
            and name != skipped
        ):
            for word in _split_name_words(MODIFIER_CLASS_PATTERN.sub("", value)):
                hints |= HINT_BITS.get(word, 0)
        elif name == "hidden" or (name == "aria-hidden" and "true" in value):
            hints |= HIDDEN_BIT
        elif name == "style" and HIDDEN_STYLE_PATTERN.search(value):
            hints |= HIDDEN_BIT
    return hints


def _clamp_char_ref(match: re.Match) -> str:
    """Truncate a numeric character reference to 8 digits to stay within Python's int conversion limit.

    All values above U+10FFFF decode to the same replacement character, so the result is unaffected.
    """
    return match[0] if match[0] == "&#" else f"&#{match[1][:8] or 0}"
