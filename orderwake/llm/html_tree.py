"""A lenient HTML parser that produces flat lists of elements and text runs.

Elements are indexed in document order and store their parent's index, so neither the parser nor its callers
need recursion, regardless of nesting depth.
"""

from __future__ import annotations

from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags grouped by layout and closing behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_INLINE_CONTAINERS = frozenset(
    "button iframe noscript object select svg template video".split()
)

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "body": (("head",), ()),
}


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str | None]
    parent: int
    block: int


class TextRun(NamedTuple):
    """Text directly inside an element. Runs share a ``paragraph`` unless a block boundary separates them."""

    text: str
    element: int
    paragraph: int
    in_link: bool


def parse(html: str) -> tuple[list[Element], list[TextRun]]:
    """Parse HTML into elements and text runs.

    Element 0 is the document root. An element's ``block`` is itself or its nearest block-level ancestor.
    """
    builder = _TreeBuilder()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    return builder.elements, builder.runs


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", {}, 0, 0)]
        self.runs: list[TextRun] = []
        self._open = [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        self._paragraph = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._paragraph += 1
            self._end_implied_by(tag)
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            index, parent = len(self.elements), self._open[-1]
            block = index if tag in BLOCK_TAGS else self.elements[parent].block
            self.elements.append(Element(tag, dict(attrs), parent, block))
            self._open.append(index)
            self._open_by_tag[tag].append(index)

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element. A misnested formatting end tag must not close blocks opened inside it."""
        index = self._innermost(tag)
        if tag in BLOCK_TAGS:
            self._paragraph += 1
        if (
            tag in BLOCK_TAGS
            or tag in _INLINE_CONTAINERS
            or index > self.elements[self._open[-1]].block
        ):
            self._close(index)

    def handle_data(self, data: str) -> None:
        self.runs.append(
            TextRun(data, self._open[-1], self._paragraph, self._in_link())
        )

    def _in_link(self) -> bool:
        return "href" in self.elements[self._innermost("a")].attributes

    def _end_implied_by(self, tag: str) -> None:
        block = self.elements[self._open[-1]].block
        if self.elements[block].tag == "p" and block > self._innermost(
            *_INLINE_CONTAINERS
        ):
            self._close(block)
        if tag in _IMPLICIT_CLOSE_RULES:
            sibling, scope = (
                self._innermost(*tags) for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            if sibling > scope:
                self._close(sibling)

    def _innermost(self, *tags: str) -> int:
        """Return the index of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            (indices[-1] for tag in tags if (indices := self._open_by_tag.get(tag))),
            default=0,
        )

    def _close(self, index: int) -> None:
        while index and self._open[-1] >= index:
            self._open_by_tag[self.elements[self._open.pop()].tag].pop()
