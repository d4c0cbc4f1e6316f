"""Extract lines of text from HTML, annotated with their structural context in the page."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q"
    " rp rt ruby s samp script select small source span strike strong style sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set("blockquote p pre".split())
_PARAGRAPH_TAGS = _PROSE_TAGS | set("dd dl dt li ol ul".split())

# Tags, and keywords in a role, class or id, that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments"
    " complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header login masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTENT_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """A text block. `container` is a hash of the tag and class path to its container, which spans lines `first` to `last`."""

    text: str
    in_article: bool
    is_furniture: bool
    is_headline: bool
    container: int
    first: int
    last: int


def extract_lines(html: str) -> list[Line]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    elements, blocks = parser.elements, parser.blocks
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.has_headline |= element.has_headline
        element.parent.has_main |= element.has_main

    # A wrapper around the main content is not boilerplate, regardless of its tag or attributes.
    for element in elements[1:]:
        has_most_text = 2 * element.size > elements[0].size
        is_wrapper = (
            element.has_main
            or has_most_text
            and (element.has_headline or element.tag == "form")
        )
        element.is_furniture = (
            element.parent.is_furniture or element.is_furniture and not is_wrapper
        )
    content = [
        element for element in elements if element.size and not element.is_furniture
    ]
    article = max(
        (e for e in content if e.tag == "article"),
        key=lambda e: (e.has_headline, e.size),
        default=None,
    )
    content_size = sum(block.size for block in blocks if not block.element.is_furniture)
    if article and not article.has_headline and 2 * article.size < content_size:
        article = None
    content_root = article or next(
        (element for element in content if element.is_main), elements[0]
    )

    lines = []
    for index, (text, element, link_chars) in enumerate(blocks):
        in_content = content_root.first <= index <= content_root.last
        is_headline = element.tag == "h1"
        in_article = in_content and article is not None
        is_menu = link_chars > 0.8 * len(text) and not (
            in_article and element.tag in _PROSE_TAGS
        )
        is_aside = (
            element.is_furniture
            or is_menu
            or in_article
            and element.article is not article
        )
        is_boilerplate = not in_content or is_aside and not is_headline
        container = element.holder
        lines.append(
            Line(
                text,
                in_article,
                is_boilerplate,
                is_headline,
                container.path,
                container.first,
                container.last,
            )
        )
    return lines


def _is_implicitly_closed_by(open_tag: str, next_tag: str) -> bool:
    return open_tag == "p" or next_tag in _IMPLICIT_CLOSE_RULES.get(open_tag, ())


class _Element:
    """An HTML element. `size` counts non-link characters, and `holder` is the nearest container of paragraphs."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: _Element | None,
        first: int,
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first = first
        self.last = first
        self.size = 0
        role, classes, element_id, style = (
            attributes.get(key) or "" for key in ("role", "class", "id", "style")
        )
        # Skip heading ids, which only repeat the heading text, and classes in code, which are for syntax highlighting.
        self.is_code = tag in ("code", "pre") or bool(parent and parent.is_code)
        names = (
            f"{role} {classes}"
            if tag in _HEADING_TAGS
            else f"{role} {classes} {element_id}"
        )
        words = (
            _NAME_PARTS.findall(_CONTENT_CLASS_PATTERN.sub("", names))
            if attributes and not self.is_code
            else ()
        )
        has_boilerplate_word = tag not in (
            "html",
            "body",
        ) and not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
        self.is_furniture = tag in _BOILERPLATE_TAGS or has_boilerplate_word
        self.is_main = self.has_main = tag == "main" or role == "main"
        self.has_headline = False

        is_hidden = (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(style))
        )
        self.is_unseen = (
            tag in _IGNORED_TAGS
            or is_hidden
            or has_boilerplate_word
            and tag in _INLINE_TAGS
            or bool(parent and parent.is_unseen)
        )
        self.is_link = (
            tag == "a" and "href" in attributes or bool(parent and parent.is_link)
        )
        self.columns = count()
        column = next(parent.columns) if tag == "td" else ""
        self.path = zlib.crc32(
            f"{tag}{column}.{classes}".encode(errors="replace"),
            parent.path if parent else 0,
        )
        self.block = parent.block if tag in _INLINE_TAGS else self
        self.holder = (
            parent.holder if tag in _INLINE_TAGS or tag in _PARAGRAPH_TAGS else self
        )
        self.article = self if tag == "article" else parent and parent.article


class _Block(NamedTuple):
    text: str
    element: _Element
    link_chars: int

    @property
    def size(self) -> int:
        return max(len(self.text) - self.link_chars, 0)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("", {}, None, 0)]
        self.blocks: list[_Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while tag not in _INLINE_TAGS and _is_implicitly_closed_by(
            self._current.block.tag, tag
        ):
            self.handle_endtag(self._current.block.tag)
        self._current = _Element(tag, dict(attrs), self._current, len(self.blocks))
        self.elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        target_depth = self._open[tag] - 1
        # An inline end tag never closes a block element.
        while self._open[tag] > target_depth >= 0 and (
            tag not in _INLINE_TAGS or self._current.tag in _INLINE_TAGS
        ):
            self._leave()

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(data)
            if self._current.is_link:
                self._link_chars += len(" ".join(data.split())) + 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The base implementation raises on most such sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._current.is_unseen:
            self._leave()
        self._end_block()
        while self._current:
            self._leave()

    def _leave(self) -> None:
        self._current.last = len(self.blocks) - 1
        self._open[self._current.tag] -= 1
        self._current = self._current.parent

    def _end_block(self) -> None:
        if not self._parts or self._current.is_unseen:
            return
        if text := " ".join("".join(self._parts).split()):
            block = self._current.block
            self.blocks.append(_Block(text, block, self._link_chars))
            block.size += self.blocks[-1].size
            block.has_headline |= block.tag == "h1"
        self._parts, self._link_chars = [], 0
