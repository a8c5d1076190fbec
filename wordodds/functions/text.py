"""Text tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    crc32,
    lit,
    regexp_replace,
    split,
    transform,
)

from wordodds.functions import ColumnOrName

# Characters allowed in a token. They are listed explicitly because the JVM matches a character list with one table
# lookup, whereas character ranges need one call per range.
WORD_CHARACTERS = string.ascii_letters + string.digits + "_"
# ASCII whitespace other than the space: tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE_WHITESPACE_PATTERN = r"[\t-\r]"


def tokens(text: ColumnOrName) -> Column:
    """Split ``text`` on ASCII whitespace, removing characters outside ``A-Za-z0-9_`` and dropping empty tokens.

    Case, order and duplicates are preserved: ``U.S. don't`` becomes ``[US, dont]``. Null input returns an empty array.
    """
    normalized = regexp_replace(
        coalesce(text, lit("")), NON_SPACE_WHITESPACE_PATTERN, " "
    )
    cleaned = regexp_replace(normalized, f"[^{WORD_CHARACTERS} ]", "")
    return array_remove(split(cleaned, " "), "")


def hash_tokens(token_array: ColumnOrName, num_buckets: int) -> Column:
    """Replace each token with its CRC-32 bucket index, cast to a string so it can still be used as a token."""
    return transform(
        token_array, lambda token: (crc32(token) % num_buckets).cast("string")
    )
