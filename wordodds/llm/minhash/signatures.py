"""Shingle sets and their MinHash signatures."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wordodds.llm.support.arrays import batch_ranges, expand_ranges, lengths_to_offsets

# Number of hash values processed per batch, chosen to fit in the CPU cache.
_CACHED_VALUES = 1 << 15


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of a batch of texts, sorted within each text and concatenated."""

    hashes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes | None]:
        """Return a 128-bit digest of each set, or None for an empty set."""
        bounds = pairwise(self.offsets.tolist())
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end]) if end > start else None
            for start, end in bounds
        ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts, and the word count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ]
    )
    return hashes[encoded.indices.to_numpy()[is_word]], counts


@dataclass(frozen=True)
class Similarity:
    """The similarity threshold and MinHash parameters for near-duplicate detection.

    Texts are split on ASCII whitespace, with only A to Z lowercased. A text's set contains its shingles of
    ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two texts are near duplicates if the
    Jaccard similarity of their sets meets the ``percent`` threshold. A pair exactly at the threshold is missed with
    probability at most ``miss_probability``, and the false negative rate drops sharply above it.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )
        if self.min_matches < 1:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for a similarity of {self.percent}%"
            )

    @cached_property
    def min_matches(self) -> int:
        """The highest threshold on matching coordinates that satisfies ``miss_probability``, from the binomial CDF."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_probability for probability in cdf)

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Compute the shingle set of each full text."""
        word_hashes, counts = _hash_words(texts)
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[expand_ranges(starts[:-1], counts)] = word_hashes
        shingles = np.zeros(starts[-1], np.uint64)
        for shift in range(self.shingle_words):
            shingles += padded[shift : shift + len(shingles)]
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles ^= shingles >> np.uint64(32)

        counts = np.where(counts > 0, np.maximum(counts - padding, 1), 0)
        shingles = shingles[expand_ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return ShingleSets(
            shingles[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Random odd multipliers, each of which defines a permutation of the 64-bit integers."""
        return np.random.default_rng(self.seed).integers(
            0, 1 << 64, (self.coordinates, 1), np.uint64
        ) | np.uint64(1)

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one row per set with one *key* per coordinate, packing its index (high bits) and minimum hash."""
        non_empty = np.flatnonzero(sets.sizes)
        offsets = lengths_to_offsets(sets.sizes[non_empty])
        min_hashes = np.empty((self.coordinates, len(non_empty)), np.uint64)
        for first, stop in batch_ranges(offsets, _CACHED_VALUES):
            hashes = sets.hashes[offsets[first] : offsets[stop]]
            starts = offsets[first:stop] - offsets[first]
            step = max(_CACHED_VALUES // len(hashes), 1)
            for coord_start in range(0, self.coordinates, step):
                permuted = self._permutations[coord_start : coord_start + step] * hashes
                min_hashes[coord_start : coord_start + step, first:stop] = (
                    np.minimum.reduceat(permuted, starts, axis=1)
                )
        value_bits = 63 - self.coordinates.bit_length()
        keys = np.zeros((len(sets.sizes), self.coordinates), np.int64)
        keys[non_empty] = (
            min_hashes.T.view(np.int64) & (1 << value_bits) - 1
            | np.arange(self.coordinates) << value_bits
        )
        return keys
