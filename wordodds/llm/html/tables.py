"""Render HTML tables as column-aligned text."""

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

GUTTER = 2
# Cap padding so that output size stays linear in the size of the markup. Longer lines overflow their column, and tables
# with more columns are rendered without alignment. No text is lost in either case.
MAX_COLUMN_WIDTH = 80
MAX_COLUMNS = 64


class Cell(NamedTuple):
    """A table cell's rendered lines, alignment, column span and row span."""

    lines: list[str]
    align: str
    columns: int
    rows: int


def display_width(text: str) -> int:
    """Return the monospace display width of ``text``, counting wide characters as two and combining ones as zero."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(character)
            else 1 + (unicodedata.east_asian_width(character) in ("F", "W"))
        )
        for character in text
    )


def _build_grid(rows: Sequence[Sequence[Cell]]) -> list[dict[int, Cell]] | None:
    """Index each row's cells by starting column, skipping columns occupied by row spans from earlier rows.

    Return None if the cells do not fit within `MAX_COLUMNS`.
    """
    next_free_row = [0] * MAX_COLUMNS
    grid = []
    for row_index, row in enumerate(rows):
        cells_by_column, column = {}, 0
        for cell in row:
            while column < MAX_COLUMNS and next_free_row[column] > row_index:
                column += 1
            if column == MAX_COLUMNS:
                return None
            span = min(cell.columns, MAX_COLUMNS - column)
            cells_by_column[column] = cell._replace(columns=span)
            next_free_row[column : column + span] = [row_index + cell.rows] * span
            column += span
        grid.append(cells_by_column)
    return grid


def _column_starts(grid: Sequence[dict[int, Cell]]) -> list[int]:
    """Return column start offsets, sizing columns to their cells. A spanning cell widens its last column if needed."""
    widths = [0] * MAX_COLUMNS
    cells = (entry for row in grid for entry in row.items() if entry[1].lines)
    for column, cell in sorted(cells, key=lambda entry: entry[1].columns):
        required_width = (
            min(max(map(display_width, cell.lines)), MAX_COLUMN_WIDTH) + GUTTER
        )
        widths[column + cell.columns - 1] += max(
            required_width - sum(widths[column : column + cell.columns]), 0
        )
    return [0, *accumulate(widths)]


def _render_row_line(
    row: dict[int, Cell], line_index: int, starts: Sequence[int]
) -> str:
    parts, position = [], 0
    for column, cell in row.items():
        if line_index < len(cell.lines) and (text := cell.lines[line_index]):
            width = display_width(text)
            padding = max(
                starts[column + cell.columns] - starts[column] - GUTTER - width, 0
            )
            start = starts[column] + {"right": padding, "center": padding // 2}.get(
                cell.align, 0
            )
            gap = max(start - position, GUTTER if parts else 0)
            parts += " " * gap, text
            position += gap + width
    return "".join(parts)


def render_table(rows: Sequence[Sequence[Cell]]) -> Iterator[str]:
    """Yield the rendered lines of a table. Each row's height is set by its tallest cell."""
    grid = _build_grid(rows)
    if grid is None:
        yield from (
            (" " * GUTTER).join(" ".join(cell.lines) for cell in row) for row in rows
        )
        return
    starts = _column_starts(grid)
    for row in grid:
        for line_index in range(
            max((len(cell.lines) for cell in row.values()), default=0)
        ):
            yield _render_row_line(row, line_index, starts)
