"""Executor-side logic for quantizing batches of vectors and comparing vectors within a bounded-size tile."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from wordodds.llm.embeddings.codes import quantizer
from wordodds.llm.support.arrays import flat_bytes, flat_lists
from wordodds.llm.support.components import local_components
from wordodds.llm.support.tasks import Columns

QUANTIZED_SCHEMA = "code binary, factors array<float>, buckets array<bigint>, crowd int"


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, which is exact, to avoid overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized values of the valid vectors, grouped by dimension."""
    values, offsets = flat_lists(embeddings)
    lengths = np.diff(offsets)
    for dimensions in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == dimensions)
        vectors = values[offsets[rows, None] + np.arange(dimensions)]
        is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        if is_valid.any():
            vectors = _rescale(vectors[is_valid])
            yield rows[is_valid], vectors / np.linalg.norm(
                vectors, axis=1, keepdims=True
            )


def _column_to_matrix(tile: pa.Table, column: str) -> np.ndarray:
    values = tile[column].combine_chunks()
    return (flat_lists if pa.types.is_list(values.type) else flat_bytes)(values)[
        0
    ].reshape(len(tile), -1)


@dataclass(frozen=True)
class LshSearch:
    """Random-hyperplane LSH search using ``tables`` hash tables with ``planes`` hyperplanes each.

    Vectors within half the threshold angle of one of the ``centres`` form a *dense cluster* (the ``crowd`` column).
    By the triangle inequality, every pair in a cluster meets the threshold, so those comparisons are skipped.
    """

    threshold: float
    planes: int
    tables: int
    seed: int
    centres: tuple[np.ndarray, ...] = ()

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        threshold: float,
        bucket_size: int,
        miss_probability: float,
        seed: int,
    ) -> Self:
        """Choose enough hyperplanes for the target mean bucket size and enough tables to bound the miss probability."""
        n_planes = max(math.ceil(math.log2(max(n_vectors, 1) / bucket_size)), 0)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** n_planes
        n_tables = (
            1
            if collision_prob == 1
            else math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
        )
        return cls(threshold, n_planes, n_tables, seed)

    def with_centres(self, sample: pa.Array, min_members: float) -> Self:
        """Return a copy with a center for each sampled cluster of at least ``min_members`` vectors, largest first."""
        centers = []
        for _, unit_vectors in _unit_vectors(sample):
            adjacency = unit_vectors @ unit_vectors.T >= self.threshold
            sizes = adjacency.sum(axis=1)
            while sizes.max() >= min_members:
                members = np.flatnonzero(adjacency[sizes.argmax()])
                vector_sum = unit_vectors[members].sum(axis=0)
                centers.append(vector_sum / np.linalg.norm(vector_sum))
                sizes -= adjacency[:, members].sum(axis=1)
                adjacency[:, members] = False
        return replace(self, centres=tuple(centers))

    def _crowds(self, unit_vectors: np.ndarray) -> list[int | None]:
        cluster_ids = [
            index
            for index, center in enumerate(self.centres)
            if len(center) == unit_vectors.shape[1]
        ]
        centers = np.reshape(
            [self.centres[index] for index in cluster_ids], (-1, unit_vectors.shape[1])
        )
        rounding_tolerance = 1e-9
        is_member = (
            unit_vectors @ centers.T
            >= math.cos(math.acos(self.threshold) / 2) + rounding_tolerance
        )
        return [
            cluster_ids[mask.argmax()] if mask.any() else None for mask in is_member
        ]

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id for each vector and hash table: the hyperplane sign bits packed into an integer."""
        rng = np.random.default_rng(
            [self.seed, unit_vectors.shape[1], self.planes, self.tables]
        )
        sign_bits = (
            unit_vectors
            @ rng.standard_normal((unit_vectors.shape[1], self.tables * self.planes))
            > 0
        )
        return sign_bits.reshape(len(unit_vectors), self.tables, self.planes) @ (
            1 << np.arange(self.planes)
        )

    def encode(self, embeddings: pa.Array) -> Columns:
        """Compute the `QUANTIZED_SCHEMA` columns, which are null for null, empty, zero or non-finite vectors."""
        quantized = [(None,) * 4] * len(embeddings)
        for rows, unit_vectors in _unit_vectors(embeddings):
            codes, factors = quantizer(unit_vectors.shape[1], self.seed).encode(
                unit_vectors
            )
            for row, values in zip(
                rows,
                zip(
                    map(bytes, codes),
                    factors,
                    self.buckets(unit_vectors),
                    self._crowds(unit_vectors),
                ),
            ):
                quantized[row] = values
        return list(zip(*quantized))

    def _undecided_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs whose upper confidence bound reaches the threshold.

        If the tile has two blocks, only cross-block pairs are considered.
        """
        is_single_block = tile["side"].null_count > 0
        if is_single_block:
            rows = columns = np.arange(len(tile))
        else:
            rows, columns = (
                np.flatnonzero(tile["side"].to_numpy() == side) for side in (0, 1)
            )
        tile_quantizer = quantizer(tile["dimensions"][0].as_py(), self.seed)
        factors = _column_to_matrix(tile, "factors")
        estimates = tile_quantizer.estimates(
            _column_to_matrix(tile, "code"), factors, rows, columns
        )
        min_factors = factors.min(axis=1)
        # Unclustered vectors have NaN here, which compares unequal to everything, including itself.
        cluster_ids = tile["crowd"].to_numpy()
        max_margin = tile_quantizer.margins(
            min_factors.min(), min_factors.min(), self.threshold
        )
        pair_indices = np.nonzero(
            (estimates >= self.threshold - max_margin)
            & (cluster_ids[rows, None] != cluster_ids[columns])
        )
        left = rows[pair_indices[0]]
        right = columns[pair_indices[1]]
        is_candidate = (
            estimates[pair_indices]
            + tile_quantizer.margins(
                min_factors[left], min_factors[right], self.threshold
            )
            >= self.threshold
        )
        if is_single_block:
            is_candidate &= left < right
        return left[is_candidate], right[is_candidate]

    def screen(self, tile: pa.Table) -> Columns:
        """Return the ``digest`` of each vector in one of the tile's candidate pairs, using only the binary codes."""
        return [
            tile["digest"]
            .combine_chunks()
            .take(np.union1d(*self._undecided_pairs(tile)))
        ]

    def confirm(self, tile: pa.Table) -> Columns:
        """Verify the tile's candidate pairs with exact cosine similarity.

        For each matched vector, return its ``digest``, the number of rows it matches in this tile, its ``node``, and
        the smallest node in its local component. To avoid double counting, a pair is only counted in the first hash
        table in which it collides.
        """
        left, right = self._undecided_pairs(tile)
        for earlier_buckets in _column_to_matrix(tile, "buckets").T[
            : tile["table"][0].as_py()
        ]:
            is_new = earlier_buckets[left] != earlier_buckets[right]
            left, right = left[is_new], right[is_new]

        vectors = _rescale(_column_to_matrix(tile, "embedding"))
        norms = np.linalg.norm(vectors, axis=1)
        (rows, row_inverse), (columns, column_inverse) = (
            np.unique(indices, return_inverse=True) for indices in (left, right)
        )
        dot_products = (vectors[rows] @ vectors[columns].T)[row_inverse, column_inverse]
        is_match = dot_products / (norms[left] * norms[right]) >= self.threshold
        left, right = left[is_match], right[is_match]

        copies = tile["copies"].to_numpy()
        nodes = tile["node"].to_numpy()
        n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        distinct_nodes, ranks = np.unique(nodes, return_inverse=True)
        component_ids = distinct_nodes[
            local_components(len(distinct_nodes), ranks[left], ranks[right])
        ][ranks]
        matched = np.flatnonzero(n_links)
        digests = tile["digest"].combine_chunks().take(matched)
        return (
            digests,
            n_links[matched].astype(np.int64),
            nodes[matched],
            component_ids[matched],
        )
