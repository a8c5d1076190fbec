"""Extract the visible text of web pages, laid out as a text-mode browser would render it."""

from wordodds.llm.html.extraction import extract_text, render_page

__all__ = ["extract_text", "render_page"]
