"""Extract the visible text of an HTML page as lines, classified by their markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


def _parse_names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard HTML elements, grouped by how the parser handles them.
_VOID_TAGS = _parse_names(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _parse_names(
    """button canvas iframe noscript object script select style svg template textarea
    title"""
)
_HEADING_TAGS = _parse_names("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _parse_names(
    "blockquote caption dd dt figcaption li p pre td th"
)
_BOILERPLATE_TAGS = _parse_names("aside dialog footer form header menu nav")
_LAYOUT_TAGS = _parse_names(
    """address article body center details div dl fieldset figure hr html main ol
    section summary table tr ul"""
)
_BLOCK_TAGS = _PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS
_SIBLING_CLOSED_TAGS = _parse_names("dd dt li p td th tr")

# Words in class names, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = _parse_names(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies search share sidebar
    social sponsor sponsored subscribe widget"""
)
# Names such as ``has-sidebar`` or ``tag-social`` are modifiers and do not indicate boilerplate.
_MODIFIER_WORDS = _parse_names("category has no tag with without")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Zone(IntEnum):
    """The page region containing a line. Higher values are more likely to be main content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Line(NamedTuple):
    """The text of one block. ``prose`` is true in paragraphs, headings, list items and similar."""

    text: str
    zone: Zone
    prose: bool


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str
    block: str = ""
    zone: Zone = Zone.UNMARKED
    prose: bool = False
    unseen: bool = False
    in_article_header: bool = False


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    for name in names.split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS:
            return True
    return False


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    if tag in ("html", "body") or (tag == "header" and parent_zone == Zone.ARTICLE):
        return parent_zone
    if tag in _BOILERPLATE_TAGS or (
        attributes and tag in _BLOCK_TAGS and _has_boilerplate_name(attributes)
    ):
        return Zone.FURNITURE
    if tag == "article":
        # Per the HTML standard, a nested article is a comment on the outer article.
        return (
            Zone.ARTICLE
            if Zone.FURNITURE < parent_zone < Zone.ARTICLE
            else Zone.FURNITURE
        )
    return parent_zone


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._stack = [_Element("")]
        self._open: Counter[str] = Counter()
        self._words: list[str] = []
        self._holder: _Element | None = None
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block = self._stack[-1].block
            if block == "p" or (block == tag and tag in _SIBLING_CLOSED_TAGS):
                self.handle_endtag(block)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._stack[-1], dict(attrs)
        hidden = "hidden" in attributes or _DISPLAY_NONE_PATTERN.search(
            attributes.get("style") or ""
        )
        element = _Element(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            _classify_zone(tag, attributes, parent.zone),
            parent.prose or tag in _PROSE_TAGS,
            parent.unseen or tag in _IGNORED_TAGS or bool(hidden),
            parent.in_article_header
            or (tag == "header" and parent.zone == Zone.ARTICLE),
        )
        self._stack.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._words.append(data)
            if data.strip():
                self._holder = self._holder or self._stack[-1]
                self._only_links &= self._open["a"] > 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do; the base class may fail here."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        """Flush the current block's text, if any, as a line."""
        if element := self._holder:
            is_menu = element.zone == Zone.UNMARKED and self._only_links
            is_boilerplate = (
                is_menu or element.in_article_header
            ) and element.block not in _HEADING_TAGS
            zone = Zone.FURNITURE if is_boilerplate else element.zone
            self.lines.append(
                Line(" ".join("".join(self._words).split()), zone, element.prose)
            )
        self._words, self._holder, self._only_links = [], None, True


def read_lines(html: str) -> list[Line]:
    """Return a page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    Scripts, styles, comments and hidden elements are skipped. Unclosed tags are tolerated.
    """
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines
