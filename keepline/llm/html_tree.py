"""Lenient HTML parser that converts a page into its structural elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup main menu "
    "nav ol section table tbody td tfoot th thead tr ul".split()
)

_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = _BREAK_TAGS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Elements whose content is never body text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `names` holds its class, id and role values, and `box` is its nearest block-level ancestor."""

    tag: str
    names: str
    parent: "Element | None"
    box: "Element | None"
    is_unseen: bool


@dataclass(slots=True)
class TextRun:
    """Text directly inside an element. Runs with the same `block` number belong to the same text block."""

    element: Element
    block: int
    text: str
    is_link: bool


def parse_html(html: str) -> tuple[list[Element], list[TextRun]]:
    """Parse a page into its elements (root first, parents before children) and visible text runs in document order.

    As in browsers, a tag or comment left unterminated at the end of the page produces no text.
    """
    builder = _TreeBuilder()
    # Marked sections are the only input that can make the parser fail. Treat them as comments, as browsers do.
    builder.feed(html.replace("<![", "<!_[").replace("<!-->", "<!---->"))
    # Flush trailing text with a newline. close() would retry an unterminated tag at every "<", in quadratic time.
    builder.feed("\n")
    return builder.elements, builder.runs


def get_containing_block(element: Element) -> Element:
    """Return the element itself if it is block-level, otherwise its nearest block-level ancestor."""
    return element if element.tag in _BLOCK_TAGS else element.box


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", "", None, None, False)]
        self.runs: list[TextRun] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._block += tag in _BLOCK_TAGS or tag in _BREAK_TAGS
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while (
                open_block := get_containing_block(self._current)
            ).tag == "p" or open_block.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                if self._current.is_unseen and not open_block.is_unseen:
                    break
                self.handle_endtag(open_block.tag)
        elif tag == "a":
            self.handle_endtag("a")
        attributes = dict(attrs)
        style = attributes.get("style") or ""
        has_hidden_attr = (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(style)
        )
        names = " ".join(
            value for name, value in attrs if value and name in ("class", "id", "role")
        )
        is_hidden = (
            self._current.is_unseen or tag in _HIDDEN_TAGS or bool(has_hidden_attr)
        )
        self._current = Element(
            tag, names, self._current, get_containing_block(self._current), is_hidden
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in _BLOCK_TAGS
        while self._open[tag]:
            closed_element, self._current = self._current, self._current.parent
            self._open[closed_element.tag] -= 1
            self._block += closed_element.tag in _BLOCK_TAGS
            if closed_element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self.runs.append(
                TextRun(self._current, self._block, data, self._open["a"] > 0)
            )
