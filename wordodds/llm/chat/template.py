"""Chat template: turn delimiters, and escaping that prevents text from being parsed as a delimiter.

A window consists of ``<s>`` followed by its turns::

    <<SYS>>text<</SYS>>    [INST]text[/INST]    [ANSWER]text</s>    [ROLE]any other role[TEXT]text[/ROLE]

In turn text and role names, ``&`` and the first character of every control string are escaped as character entities.
"""

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, replace, when

WINDOW_START = "<s>"
TARGET_ROLE = "assistant"
SYSTEM_ROLE = "system"
ROLE_DELIMITERS = {
    SYSTEM_ROLE: ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    TARGET_ROLE: ("[ANSWER]", "</s>"),
}
OTHER_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
# Tokenizers encode these as special token ids wherever they appear.
SPECIAL_TOKENS = ("<|startoftext|>", "<|endoftext|>", "<unk>")

CONTROL_STRINGS = (
    WINDOW_START,
    *chain(*ROLE_DELIMITERS.values()),
    *OTHER_ROLE_DELIMITERS,
    *SPECIAL_TOKENS,
)

_ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}
_CONTROL_STRING_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ROLE_BY_OPENING = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``. Use `unescape` to restore the original."""
    text = replace(text, lit("&"), lit(_ESCAPE_ENTITIES["&"]))
    for prefix in "<[":
        suffixes = "|".join(
            re.escape(control[1:])
            for control in CONTROL_STRINGS
            if control.startswith(prefix)
        )
        text = regexp_replace(
            text, f"{re.escape(prefix)}(?={suffixes})", _ESCAPE_ENTITIES[prefix]
        )
    return text


def unescape(text: str) -> str:
    """Reverse `escape`, restoring the original text."""
    for char, entity in reversed(_ESCAPE_ENTITIES.items()):
        text = text.replace(entity, char)
    return text


def get_turn_delimiters(role: Column) -> tuple[Column, Column]:
    """Return the opening and closing delimiters for a turn with the given role."""
    role_prefix, text_prefix, text_suffix = map(lit, OTHER_ROLE_DELIMITERS)
    opening = concat(role_prefix, escape(role), text_prefix)
    closing = text_suffix
    for role_name, (prefix, suffix) in ROLE_DELIMITERS.items():
        opening = when(role == role_name, prefix).otherwise(opening)
        closing = when(role == role_name, suffix).otherwise(closing)
    return opening, closing


class ParsedTurn(NamedTuple):
    """A turn's role and text, unescaped."""

    role: str
    text: str


def parse_window(window: str) -> Iterator[ParsedTurn]:
    """Parse a formatted window into turns using only its delimiters."""
    parts = re.split(f"({_CONTROL_STRING_PATTERN})", window)
    for before, delimiter, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if delimiter in _ROLE_BY_OPENING:
            yield ParsedTurn(_ROLE_BY_OPENING[delimiter], unescape(after))
        elif delimiter == OTHER_ROLE_DELIMITERS[1]:
            yield ParsedTurn(unescape(before), unescape(after))
