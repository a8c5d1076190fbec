"""Tokenizer loading and text encoding, with a word-level cache to avoid re-encoding repeated words."""

import json
import os
import string
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wordodds.llm.support.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
)
from wordodds.storage import files

MAX_DEFINITION_BYTES = 64 << 20

# Per-task encoding cache limits: number of chunks and bytes per chunk. A full cache takes about 30 MB.
REMEMBERED_CHUNKS = 900_000
MAX_CACHED_CHUNK_LENGTH = 48
# Maximum number of uncached chunks converted to Python objects at a time.
CHUNKS_PER_CALL = 1024

# Split pattern for vocabularies with end-of-word markers. It drops whitespace, so tokens never span whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

_IS_WHITE_SPACE, _IS_PUNCTUATION, _IS_LETTER = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.whitespace, "!#$%&*,.:;?", string.ascii_letters)
)
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WHITESPACE_PENULTIMATE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the local ``TOKENIZER_DIR``."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    """Send the text of a ``tokenizer.json`` file to the executors, which need no access to ``path``."""
    if files.size_in_bytes(spark, path) > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(files.read_text(spark, path))


def _pipeline_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Find UTF-8 byte offsets of ASCII whitespace after a visible character, or punctuation after an ASCII letter."""
    candidates = np.flatnonzero((_IS_WHITE_SPACE | _IS_PUNCTUATION).take(data[1:])) + 1
    prev_byte = data[candidates - 1]
    second_prev_byte = data[candidates - 2]
    follows_visible = np.where(
        prev_byte < 0x80,
        prev_byte > 0x20,
        ~_WHITESPACE_PENULTIMATE_BYTES[second_prev_byte],
    )
    return candidates[
        np.where(
            _IS_WHITE_SPACE[data[candidates]], follows_visible, _IS_LETTER[prev_byte]
        )
    ]


def supports_chunked_encoding(definition: dict) -> bool:
    """Return whether splitting text at word boundaries is known to leave the tokenizer's output unchanged."""
    normalizers_are_chunk_safe = all(
        step["type"] in ("NFC", "NFD", "Lowercase")
        or step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        for step in _pipeline_steps(definition["normalizer"], "normalizers")
    )
    added_tokens_are_chunk_safe = not any(
        token["lstrip"]
        or token["rstrip"]
        or len(_find_split_points(np.frombuffer(token["content"].encode(), np.uint8)))
        for token in definition["added_tokens"]
    )
    pre_tokenizers = _pipeline_steps(definition["pre_tokenizer"], "pretokenizers") or [
        {}
    ]
    splits_words = pre_tokenizers[0] == _WORD_SPLITTER or (
        pre_tokenizers[0].get("type") == "ByteLevel"
        and pre_tokenizers[0].get("use_regex", True)
    )
    adds_prefix = any(
        step.get("add_prefix_space") or step.get("prepend_scheme")
        for step in pre_tokenizers
    )
    return (
        normalizers_are_chunk_safe
        and added_tokens_are_chunk_safe
        and splits_words
        and not adds_prefix
    )


class TextEncoder:
    """Encodes an array of texts by splitting them into word-sized chunks and encoding only distinct, uncached chunks.

    If the tokenizer could produce tokens that span a split point, each text is treated as a single chunk.
    """

    def __init__(
        self,
        definition: dict,
        encode_chunks: Callable[[list[str]], Iterable[Sequence[int]]],
    ):
        self._may_cut = supports_chunked_encoding(definition)
        self._encode_chunks = encode_chunks
        self._known = pa.schema(
            {"chunk": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            is_boundary[_find_split_points(data)] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flat_bytes(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return list_array(
            ids.view(np.int32),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token IDs as int32 bytes, encoding only cache misses. ``chunks`` must be distinct."""
        match_indices = pc.index_in(self._known["chunk"], chunks)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        uncached = chunks.take(miss_indices)
        batches = (
            uncached[start : start + CHUNKS_PER_CALL]
            for start in range(0, len(uncached), CHUNKS_PER_CALL)
        )
        encoded = pa.chunked_array(
            map(self._encode, batches), pa.binary()
        ).combine_chunks()
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_indices.is_valid()).chunks, encoded]
        )
        self._remember(pa.table({"chunk": uncached, "ids": encoded}))
        return ids.take(np.argsort(np.concatenate((hit_indices, miss_indices))))

    def _encode(self, chunks: pa.Array) -> pa.Array:
        id_lists = list(
            self._encode_chunks(
                chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return binary_array(
            ids.view(np.uint8), 4 * lengths_to_offsets(list(map(len, id_lists)))
        )

    def _remember(self, entries: pa.Table) -> None:
        if len(self._known) > REMEMBERED_CHUNKS:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._known = self._known[: REMEMBERED_CHUNKS * 2 // 3]
        cacheable = entries.filter(
            pc.less_equal(pc.binary_length(entries["chunk"]), MAX_CACHED_CHUNK_LENGTH)
        )
        self._known = pa.concat_tables([self._known, cacheable])
        if self._known["chunk"].num_chunks > 256:
            self._known = self._known.combine_chunks()


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> TextEncoder:
    """Build an encoder backed by the ``tokenizers`` library that does not add special tokens, truncate or pad."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable parallelism because each Spark task has a single core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"

    def encode_chunks(chunks: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        )

    return TextEncoder(json.loads(definition), encode_chunks)
