"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram vector *binds* its letters by rotating each letter
vector by its position and multiplying the three. A text profile *bundles* its trigrams by summing their vectors, and a
language prototype is the profile of all its training text. Texts are classified by cosine similarity to the prototypes.

Trigrams are weighted by the square root of their count, so that frequent words and heavily duplicated pages do not
dominate. Weights are integers, so sums are independent of partitioning.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, struct

from wordodds.llm.support.arrays import lengths_to_offsets
from wordodds.llm.support.tasks import (
    Columns,
    map_partitions,
    slice_bounds,
    slice_batches,
    text_or_empty,
    with_computed_columns,
)
from wordodds.storage import scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SEPARATOR = ord(" ")
_LETTER_BITS = 21
_WEIGHT_STEPS = 8
# Batch size limits for bundling: texts per batch, bytes per batch, and trigram vectors per matrix multiplication.
_GROUP_TEXTS = 48
_GROUP_BYTES = 1 << 18
_GROUP_TRIGRAMS = 128


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: lowercase form (the separator unless a letter or mark) and a letter mask."""
    symbols = np.full(sys.maxunicode + 1, _SEPARATOR, np.int32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code_point, character in enumerate(map(chr, range(sys.maxunicode + 1))):
        if (category := unicodedata.category(character)[0]) in "LM":
            symbols[code_point] = ord(character.lower()[0])
            is_letter[code_point] = category == "L"
    return symbols, is_letter


def extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all trigrams in order, each as three code points packed into an integer, and the trigram count per text.

    Each run of characters other than letters and marks becomes one separator, as do the start and end of a text.
    A text without letters has no trigrams.
    """
    lowercase_table, is_letter = _build_code_point_tables()
    strings = texts.to_pylist()
    symbols = lowercase_table.take(
        np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32)
    )
    separator_offsets = lengths_to_offsets([len(text) + 1 for text in strings])
    has_letter = np.logical_or.reduceat(is_letter.take(symbols), separator_offsets[:-1])

    # Keep only the first separator of each run. Adjacent texts share one, and no trigram is centred on it.
    in_word = symbols != _SEPARATOR
    kept_indices = np.flatnonzero(in_word | np.concatenate(([True], in_word[:-1])))
    symbols = symbols[kept_indices].astype(np.int64)
    boundaries = np.searchsorted(kept_indices, separator_offsets, side="right") - 1
    is_centre = np.append(np.repeat(has_letter, np.diff(boundaries)), False)
    is_centre[boundaries] = False
    packed = (
        symbols[:-2] << 2 * _LETTER_BITS | symbols[1:-1] << _LETTER_BITS | symbols[2:]
    )
    return packed[is_centre[1:-1]], np.where(has_letter, np.diff(boundaries) - 1, 0)


@lru_cache(maxsize=1 << 14)
def _rotations(letter: int, dimensions: int, seed: int) -> np.ndarray:
    """Return a letter's vector rotated by 0, 1 and 2 positions, bit-packed so that a set bit represents -1."""
    vector = np.random.default_rng([seed, letter]).integers(0, 2, dimensions, np.uint8)
    return np.packbits([np.roll(vector, shift) for shift in range(3)], axis=1)


@dataclass(frozen=True)
class RandomIndexingSpace:
    """A space of random letter vectors. Unrelated profiles have a cosine similarity near ``1 / sqrt(dimensions)``."""

    dimensions: int = 2048
    seed: int = 0

    def bind(self, packed_trigrams: np.ndarray) -> np.ndarray:
        """Return bit-packed trigram vectors. In this encoding, element-wise multiplication is XOR."""
        letters = (
            packed_trigrams >> _LETTER_BITS * np.arange(3)[:, None]
            & (1 << _LETTER_BITS) - 1
        )
        unique_letters, letter_indices = np.unique(letters, return_inverse=True)
        vectors = np.stack(
            [
                _rotations(letter, self.dimensions, self.seed)
                for letter in unique_letters.tolist()
            ]
        )
        last, middle, first = letter_indices.reshape(letters.shape)
        return vectors[first, 2] ^ vectors[middle, 1] ^ vectors[last, 0]

    def bundle(self, packed_trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one profile per row of ``counts``, which has one column per trigram."""
        profiles = np.zeros((len(counts), self.dimensions))
        if not len(packed_trigrams):
            return profiles
        weights = np.rint(_WEIGHT_STEPS * np.sqrt(counts))
        totals = weights.sum(axis=1, keepdims=True)
        exact_dtype = np.float32 if totals.max() < 1 << 24 else np.float64
        weights = weights.astype(exact_dtype)
        negative_sums = profiles.astype(exact_dtype)
        vectors = self.bind(packed_trigrams)
        for start in range(0, len(vectors), _GROUP_TRIGRAMS):
            chunk = slice(start, start + _GROUP_TRIGRAMS)
            negative_sums += weights[:, chunk] @ np.unpackbits(
                vectors[chunk], 1, self.dimensions
            ).astype(exact_dtype)
        return totals - 2 * negative_sums

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Compute the profile of each full text. A text without letters gets the zero vector."""
        packed, lengths = extract_trigrams(texts)
        encoded = pa.array(packed).dictionary_encode()
        vocab_size = len(encoded.dictionary)
        flat_indices = (
            np.repeat(np.arange(len(texts)) * vocab_size, lengths)
            + encoded.indices.to_numpy()
        )
        counts = np.bincount(flat_indices, minlength=len(texts) * vocab_size).reshape(
            len(texts), vocab_size
        )
        return self.bundle(encoded.dictionary.to_numpy(), counts)


@dataclass(frozen=True)
class LanguagePrototypes:
    """The learned languages sorted by name, with one row of ``vectors`` per language."""

    space: RandomIndexingSpace
    languages: tuple[str, ...]
    vectors: np.ndarray

    def nearest(self, texts: pa.Array) -> Iterator[tuple[str, float, bool]]:
        """Yield each text's nearest language, its cosine similarity, and whether the text contains a letter."""
        unit_vectors = self.vectors / np.linalg.norm(
            self.vectors, axis=1, keepdims=True
        )
        for bounds in slice_bounds(texts, _GROUP_BYTES, _GROUP_TEXTS):
            for profile in self.space.profiles(texts[bounds]):
                norm = np.linalg.norm(profile)
                if norm and self.languages:
                    similarities = unit_vectors @ profile / norm
                    yield self.languages[similarities.argmax()], min(
                        max(similarities.max(), 0.0), 1.0
                    ), True
                else:
                    yield UNDETERMINED, 0.0, bool(norm)


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        for language, rows in _group_by_language(batch):
            trigram_counts = pa.array(extract_trigrams(rows["text"])[0]).value_counts()
            yield pa.repeat(language, len(trigram_counts)), trigram_counts.field(
                "values"
            ), trigram_counts.field("counts")


def learn_prototypes(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    space: RandomIndexingSpace = RandomIndexingSpace(),
) -> LanguagePrototypes:
    """Learn one prototype per language from all rows with a non-null ``lang`` and a letter, including duplicates.

    Trigram counts are pre-aggregated in each task and shuffled by language and trigram, so a dominant language does not
    become a hot key. Only the prototypes are collected to the driver. Raises ValueError if there are more than
    `MAX_LANGUAGES` languages.
    """
    labelled = (
        docs.filter(col(lang).isNotNull())
        .select(text_or_empty(lang), text_or_empty(text))
        .toDF("lang", "text")
    )
    counts = map_partitions(
        labelled, _count_trigrams, "lang string, trigram bigint, n bigint"
    )
    counts = counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n"))

    def compute_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            for language, rows in _group_by_language(batch):
                profile = space.bundle(
                    rows["trigram"].to_numpy(), rows["n"].to_numpy()[None, :]
                )[0]
                yield pa.repeat(language, len(profile)), np.arange(
                    len(profile)
                ), profile.astype(np.int64)

    partial_profiles = map_partitions(
        counts, compute_partial_profiles, "lang string, dimension bigint, value bigint"
    )
    with scratch.scope(docs.sparkSession):
        sums = partial_profiles.groupBy("lang", "dimension").agg(
            F.sum("value").alias("value")
        )
        sums, totals = scratch.materialize_with_totals(
            sums, languages=count_if(col("dimension") == 0)
        )
        if totals["languages"] > MAX_LANGUAGES:
            raise ValueError(
                f"{lang} has {totals['languages']} values, but at most {MAX_LANGUAGES} can be learned"
            )
        table = sums.toArrow().sort_by(
            [("lang", "ascending"), ("dimension", "ascending")]
        )
    vectors = table["value"].to_numpy().reshape(-1, space.dimensions).astype(np.float64)
    return LanguagePrototypes(space, tuple(table["lang"].unique().to_pylist()), vectors)


def predict_language(
    docs: DataFrame, prototypes: LanguagePrototypes, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` (0 to 1), and ``has_letter``, using only the full text.

    The prediction is ``und`` with a score of 0 if the text is null or has no letters, or if no language was learned.
    Ties are broken by language name. All rows are preserved, as are all columns other than the three output columns.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(prototypes)
    return with_computed_columns(
        docs,
        text_or_empty(text),
        lambda texts: list(zip(*broadcast_prototypes.value.nearest(texts))),
        "lang_pred string, score double, has_letter boolean",
    )


def filter_identified_documents(
    docs: DataFrame,
    prototypes: LanguagePrototypes,
    min_score: float = 0.05,
    min_chars: int = 16,
) -> DataFrame:
    """Drop documents that have no letters or match no learned language. The columns are unchanged.

    Texts shorter than ``min_chars`` have too few trigrams to score reliably, so they are exempt from ``min_score``.
    A null ``lang`` is filled with the prediction. If no language was learned, every document with a letter is kept.
    """
    predictions = predict_language(
        docs.select(struct("*").alias("doc"), "text"), prototypes
    ).filter("has_letter")
    if prototypes.languages:
        doc_with_lang = col("doc").withField("lang", coalesce("doc.lang", "lang_pred"))
        predictions = predictions.filter(
            (col("score") >= min_score) | (length("text") < min_chars)
        ).withColumn("doc", doc_with_lang)
    return predictions.select("doc.*")
