"""Render an element tree as unwrapped lines, handling whitespace, block spacing, list markers and indentation."""

import re
from collections.abc import Iterator
from itertools import count, repeat

from wordodds.llm.html import tags
from wordodds.llm.html.tables import Cell, render_table
from wordodds.llm.html.tree import Element

BULLET = "* "
INDENT = "  "

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f\r]+")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


class _LineBuffer:
    """Accumulates the rendered lines of a page or table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._space_due = self._blank_line_due = False
        # Line prefix for each enclosing block. A list marker is replaced with spaces after its first use.
        self._margins: list[str] = []
        # Item counter for each enclosing list; yields None for unordered lists.
        self._numbering: list[Iterator[int | None]] = []

    def _put(self, text: str) -> None:
        self._pieces.append(" " + text if self._space_due and self._pieces else text)
        self._space_due = False

    def end_line(self, even_if_empty: bool = False) -> None:
        text = "".join(self._pieces).replace("\xa0", " ").replace("\xad", "").rstrip()
        self._pieces, self._space_due = [], False
        if text:
            if self._blank_line_due and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines.append("".join(self._margins) + text)
            self._margins = [" " * len(margin) for margin in self._margins]
            self._blank_line_due = False
        elif even_if_empty and self.lines:
            self.lines.append("")

    def _text(self, text: str, white_space: str) -> None:
        for line_index, line in enumerate(
            text.split("\n") if white_space.startswith("pre") else [text]
        ):
            if line_index:
                self.end_line(even_if_empty=True)
            if white_space in ("pre", "pre-wrap"):
                self._put(line)
                continue
            if "  " in line or not line.isprintable():
                line = _COLLAPSIBLE_WHITESPACE.sub(" ", line)
            self._space_due |= line.startswith(" ")
            if stripped := line.strip(" "):
                self._put(stripped)
                self._space_due = line.endswith(" ")

    def _item_mark(self, item: Element) -> str:
        number = next(self._numbering[-1]) if self._numbering else None
        if number is None:
            return BULLET
        if (ordinal := _get_int_attribute(item, "value", number)) != number:
            self._numbering[-1] = count(ordinal + 1)
        return f"{ordinal}. "

    def _list(self, element: Element, white_space: str) -> None:
        if element.tag != "ol":
            self._numbering.append(repeat(None))
        elif "reversed" in element.attributes:
            n_items = sum(
                isinstance(child, Element) and child.tag == "li"
                for child in element.children
            )
            self._numbering.append(
                count(_get_int_attribute(element, "start", n_items), -1)
            )
        else:
            self._numbering.append(count(_get_int_attribute(element, "start", 1)))
        self.content(element, white_space)
        self._numbering.pop()

    def _table_rows(
        self, element: Element, rows: list[list[Cell]], white_space: str
    ) -> None:
        """Collect table cells into ``rows``. Captions and other content outside cells are rendered immediately."""
        for child in element.children:
            if isinstance(child, str) or child.tag not in tags.TABLE_PARTS - {
                "caption"
            }:
                self._node(child, white_space)
            elif child.tag in tags.CELLS:
                align = (
                    child.style.get("text-align")
                    or (child.attributes.get("align") or "").lower()
                )
                spans = (
                    max(_get_int_attribute(child, name, 1), 1)
                    for name in ("colspan", "rowspan")
                )
                rows[-1].append(Cell(render_lines(child), align, *spans))
            else:
                if child.tag == "tr":
                    rows.append([])
                self._table_rows(child, rows, white_space)

    def _table(self, element: Element, white_space: str) -> None:
        rows: list[list[Cell]] = []
        self._table_rows(element, rows, white_space)
        self.end_line()
        for line in render_table(rows):
            self._put(line)
            self.end_line(even_if_empty=True)

    def _block(self, element: Element, white_space: str) -> None:
        tag = element.tag
        is_spaced = tag in tags.SPACED_BLOCKS and not (
            tag in tags.LISTS and self._numbering
        )
        self.end_line()
        self._blank_line_due |= is_spaced
        self._margins.append(
            self._item_mark(element)
            if tag == "li"
            else INDENT if tag in tags.INDENTED else ""
        )
        render = (
            self._table
            if tag == "table"
            else self._list if tag in tags.LISTS else self.content
        )
        render(element, white_space)
        self.end_line()
        self._margins.pop()
        self._blank_line_due |= is_spaced

    def _node(self, node: Element | str, white_space: str) -> None:
        if isinstance(node, str):
            self._text(node, white_space)
        elif node.tag == "br":
            self.end_line(even_if_empty=True)
        else:
            display = node.style.get(
                "display", "block" if node.tag in tags.BLOCKS else "inline"
            )
            render = (
                self.content
                if display.startswith(("inline", "contents")) and node.tag != "table"
                else self._block
            )
            render(
                node,
                node.style.get(
                    "white-space",
                    "pre" if node.tag in tags.PREFORMATTED else white_space,
                ),
            )

    def content(self, element: Element, white_space: str) -> None:
        for child in element.children:
            self._node(child, white_space)


def render_lines(element: Element) -> list[str]:
    """Render an element's content as lines, without leading or trailing blank lines."""
    buffer = _LineBuffer()
    buffer.content(element, element.style.get("white-space", "normal"))
    buffer.end_line()
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines
