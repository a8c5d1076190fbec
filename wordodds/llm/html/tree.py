"""Parse HTML into a tree of visible content, inferring omitted tags and dropping hidden elements.

Visibility is determined by tag names, the ``hidden`` and ``open`` attributes, and the page's own CSS (see `styles`).
Scripts are not executed.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

from wordodds.llm.html import tags
from wordodds.llm.html.styles import HIDING_VALUES, StyleCascade

# Content nested deeper than this is kept, but flattened into its ancestor at this depth.
MAX_DEPTH = 100

_LONG_NUMERIC_CHAR_REF = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes, CSS keyword values, and children in document order."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack, and the list that its content is appended to."""

    element: Element
    content: list[Element | str]
    shows_text: bool

    @property
    def is_folded(self) -> bool:
        return self.element.tag == "details" and "open" not in self.element.attributes


def _is_displayed(element: Element, parent: _OpenElement) -> bool:
    if element.tag in tags.NON_RENDERED or (
        parent.is_folded and element.tag != "summary"
    ):
        return False
    if "display" in element.style:
        return element.style["display"] != "none"
    return "hidden" not in element.attributes and (
        element.tag != "dialog" or "open" in element.attributes
    )


class _TreeBuilder(HTMLParser):
    def __init__(self, cascade: StyleCascade):
        super().__init__()
        self._cascade = cascade
        self.root = Element("body")
        self._stack = [_OpenElement(self.root, self.root.children, True)]
        # Map each open tag to its stack indices, so that lookup cost is independent of nesting depth.
        self._places: dict[str, list[int]] = defaultdict(list)

    def _innermost(self, names: Iterable[str]) -> int:
        return max(
            (self._places[name][-1] for name in self._places.keys() & names), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag = self._stack.pop().element.tag
            self._places[tag].pop()
            if not self._places[tag]:
                del self._places[tag]
            if len(self._stack) >= MAX_DEPTH and tag in tags.BLOCKS:
                self._stack[-1].content.append(Element("div"))

    def _close(self, names: Iterable[str], boundaries: Iterable[str]) -> bool:
        """Close the innermost matching element and its descendants, unless one of ``boundaries`` is open inside it."""
        depth = self._innermost(names)
        if not depth or depth < self._innermost(boundaries):
            return False
        self._close_from(depth)
        return True

    def _open(self, element: Element) -> None:
        parent = self._stack[-1]
        content = element.children
        if _is_displayed(element, parent):
            parent.content.append(element)
            if len(self._stack) >= MAX_DEPTH:
                content = parent.content
        if element.tag not in tags.VOID:
            visibility = element.style.get("visibility")
            is_invisible = visibility in HIDING_VALUES["visibility"]
            shows_text = visibility == "visible" or (
                parent.shows_text and not is_invisible
            )
            self._places[element.tag].append(len(self._stack))
            self._stack.append(_OpenElement(element, content, shows_text))

    def _prepare_table_part(self, tag: str) -> None:
        """Close the previous cell, row or row group, and open an implicit row if a cell has none."""
        parents = (
            tags.TABLE_STRUCTURE
            if tag in tags.CELLS
            else tags.TABLE_STRUCTURE - {"tr"} if tag == "tr" else ("table",)
        )
        self._close_from(self._innermost(parents) + 1)
        if tag in tags.CELLS and self._stack[-1].element.tag != "tr":
            self._open(Element("tr"))

    def _imply_end_tags(self, tag: str) -> None:
        if tag in tags.PARAGRAPH_CLOSING_TAGS:
            self._close(("p",), tags.SCOPE_BOUNDARIES)
        if tag == "li":
            self._close(("li",), tags.SCOPE_BOUNDARIES | tags.LISTS)
        elif tag in tags.DEFINITION_PARTS:
            self._close(tags.DEFINITION_PARTS, tags.SCOPE_BOUNDARIES | {"dl"})
        elif tag in tags.HEADINGS:
            self._close(tags.HEADINGS, tags.BLOCKS)
        elif tag in ("optgroup", "option"):
            self._close(("option",), ("select",))
            self._close((tag,), ("select",))
        elif tag in ("rp", "rt"):
            self._close(("rp", "rt"), ("ruby",))
        elif tag in ("a", "button"):
            self._close((tag,), tags.BLOCKS)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in tags.DOCUMENT_STRUCTURE:
            return
        if tag in tags.TABLE_PARTS:
            if self._innermost(("table",)) <= self._innermost(("template",)):
                return
            self._prepare_table_part(tag)
        self._imply_end_tags(tag)
        # For duplicate attributes, keep the first occurrence.
        attributes = dict(reversed(attrs))
        self._open(Element(tag, attributes, self._cascade.style_of(tag, attributes)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in tags.VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in tags.DOCUMENT_STRUCTURE:
            return
        if tag == self._stack[-1].element.tag:
            self._close_from(len(self._stack) - 1)
        elif tag == "br":
            self._open(Element("br"))
        elif tag == "p":
            if not self._close(("p",), tags.SCOPE_BOUNDARIES):
                self._stack[-1].content.append(Element("p"))
        elif tag in tags.NON_RENDERED:
            self._close((tag,), ())
        elif tag == "table" or tag in tags.TABLE_PARTS:
            self._close((tag,), ("table", "template"))
        elif tag in tags.BLOCKS or tag in tags.SCOPE_BOUNDARIES or tag == "select":
            self._close(
                tags.HEADINGS if tag in tags.HEADINGS else (tag,),
                tags.SCOPE_BOUNDARIES - {"button"},
            )
        else:
            self._close((tag,), tags.BLOCKS)

    def handle_data(self, data: str) -> None:
        parent = self._stack[-1]
        if not parent.is_folded:
            # Invisible text still occupies layout space, so it separates the adjacent text.
            parent.content.append(data if parent.shows_text else " ")


def parse_visible_tree(html: str) -> Element:
    """Parse a page and return the root of a tree containing its visible elements and text."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    # Truncate to stay under Python's integer conversion limit. Eight digits already exceed the largest code point.
    html = _LONG_NUMERIC_CHAR_REF.sub(
        lambda match: "&#0" + match[1].lstrip("0")[:8], html
    )
    builder = _TreeBuilder(StyleCascade(html))
    builder.feed(html)
    builder.close()
    return builder.root
