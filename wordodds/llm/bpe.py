"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

The merging and the decoding are done here. Only the file's text rules, its normalizer and its word splitter, are
applied by the ``tokenizers`` library, whose Unicode tables define them. Nothing is shuffled.

All three operators keep every row, repeated ones included, and every column but those that they add.
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from wordodds.llm.support.arrays import (
    flat_lists,
    token_ids_to_bytes,
    list_array,
    lengths_to_offsets,
)
from wordodds.llm.support.tasks import Columns, text_or_empty, with_computed_columns
from wordodds.llm.vocabulary import TextEncoder, broadcast_definition

# Maps a pair of adjacent token ids to (merge rank, merged token id).
Merges = Mapping[tuple[int, int], tuple[int, int]]

_NO_SYMBOL = -1


def merge_symbols(ids: Sequence[int], merges: Merges) -> list[int]:
    """Apply BPE merges to one word in O(n log n), lowest rank first, breaking ties from left to right.

    Symbols are stored in a doubly linked list and candidate merges in a priority queue. The queue uses lazy deletion:
    an entry becomes stale when one of its symbols is merged, and is skipped when popped.
    """
    queue = [
        (merges[pair][0], left, pair)
        for left, pair in enumerate(pairwise(ids))
        if pair in merges
    ]
    heapify(queue)
    # A single sentinel terminates both ends of the list, since index -1 refers to the last element.
    symbols = [*ids, _NO_SYMBOL]
    prev_index = list(range(-1, len(ids)))
    next_index = list(range(1, len(ids) + 2))
    while queue:
        _, left, pair = heappop(queue)
        right = next_index[left]
        if (symbols[left], symbols[right]) != pair:
            continue
        symbols[left] = merged = merges[pair][1]
        symbols[right] = _NO_SYMBOL
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if rule := merges.get(pair := (symbols[prev_index[left]], merged)):
            heappush(queue, (rule[0], prev_index[left], pair))
        if rule := merges.get(pair := (merged, symbols[successor])):
            heappush(queue, (rule[0], left, pair))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped)
    }


def _validate_tokenizer_options(definition: dict) -> None:
    model = definition["model"]
    if model["type"] != "BPE":
        raise ValueError(f"not a BPE tokenizer: {model['type']}")
    options = (
        "dropout",
        "continuing_subword_prefix",
        "fuse_unk",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        if any(token[option] for token in definition["added_tokens"]):
            unsupported.append(f"added tokens with {option}")
    if definition["decoder"] and definition["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {definition['decoder']['type']}")
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")


class Codec:
    """Encodes and decodes Arrow arrays with one vocabulary."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self._ids = model["vocab"]
        self._unknown = self._ids.get(model.get("unk_token"))
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = {
            (self._ids[left], self._ids[right]): (rank, self._ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(definition | empty_model))
        self._normalize = (
            preprocessor.normalizer.normalize_str if definition["normalizer"] else str
        )
        self._splitter = preprocessor.pre_tokenizer
        self.encode = TextEncoder(
            definition, lambda chunks: [self._encode_chunk(chunk) for chunk in chunks]
        )

        self._is_byte_level = definition["decoder"] is not None
        self._spellings = self._spell(self._ids | self._added)

    def _spell(self, vocab: Mapping[str, int]) -> pa.Array:
        alphabet = _byte_alphabet()
        bytes_by_id = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_encoded = self._is_byte_level and all(
                char in alphabet for char in token
            )
            bytes_by_id[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_encoded else token.encode()
            )
        return pa.array(bytes_by_id, pa.binary())

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                ids.append(self._added[part])
            elif part := self._normalize(part):
                for word, _ in (
                    [(part, None)]
                    if self._splitter is None
                    else self._splitter.pre_tokenize_str(part)
                ):
                    ids += merge_symbols(self._symbols(word), self._merges)
        return ids

    def _symbols(self, word: str) -> list[int]:
        chars = [*word[:-1], word[-1] + self._word_end]
        return [
            symbol
            for char in chars
            if (symbol := self._ids.get(char, self._unknown)) is not None
        ]

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode token ids to text. Tokens are concatenated as bytes for a byte-level decoder, else space-separated."""
        ids, offsets = flat_lists(token_ids)
        in_range = (ids >= 0) & (ids < len(self._spellings))
        tokens = self._spellings.take(pa.array(ids, pa.int32(), mask=~in_range))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            list_array(tokens.drop_null(), offsets),
            b"" if self._is_byte_level else b" ",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> Codec:
    return Codec(json.loads(definition))


def _load_validated_definition(df: DataFrame, tokenizer_path: str):
    definition = broadcast_definition(df.sparkSession, tokenizer_path)
    _validate_tokenizer_options(json.loads(definition.value))
    return definition


def encode(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Encode the full text into a ``token_ids`` column. Null or empty text produces no tokens.

    No special tokens are inserted, but any that appear literally in the text are encoded to their ids.
    """
    definition = _load_validated_definition(df, tokenizer_path)
    return with_computed_columns(
        df,
        text_or_empty(text_col),
        lambda texts: [_load_codec(definition.value).encode(texts)],
        "token_ids array<int>",
    )


def decode(
    df: DataFrame, tokenizer_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. Null and unknown ids are skipped; a null array yields empty text."""
    definition = _load_validated_definition(df, tokenizer_path)
    ids = col(token_ids_col).cast("array<int>")
    return with_computed_columns(
        df,
        ids,
        lambda batch: [_load_codec(definition.value).decode(batch)],
        "decoded string",
    )


def round_trip(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Apply `encode` and `decode` in one pass. Also add ``token_bytes``, the ids as little-endian 32-bit integers."""
    definition = _load_validated_definition(df, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> Columns:
        codec = _load_codec(definition.value)
        ids = codec.encode(texts)
        return ids, token_ids_to_bytes(ids), codec.decode(ids)

    schema = "token_ids array<int>, token_bytes binary, decoded string"
    return with_computed_columns(df, text_or_empty(text_col), encode_and_decode, schema)
