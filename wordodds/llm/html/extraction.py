"""Extract text from a DataFrame of HTML pages."""

from pyspark.sql import DataFrame

from wordodds.llm.html.layout import render_lines
from wordodds.llm.html.tree import parse_visible_tree
from wordodds.llm.support.tasks import text_or_empty, with_computed_columns


def render_page(html: str) -> str:
    """Return all visible text of a page. Any string is accepted; malformed markup is repaired as in a browser."""
    return "\n".join(render_lines(parse_visible_tree(html)))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add or replace a ``text`` column with the visible text of each page. Does not trigger a shuffle.

    Paragraphs and headings are separated by blank lines, list items get markers and indentation, and table cells are
    aligned in columns. Navigation and other boilerplate are not removed. A null or empty page yields an empty string.
    All rows are preserved, including duplicates.
    """
    return with_computed_columns(
        pages,
        text_or_empty(html),
        lambda batch: [[render_page(page) for page in batch.to_pylist()]],
        "text string",
    )
