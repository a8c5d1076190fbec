"""Count signature collisions within a size-bounded tile of documents, and verify candidates on full shingle sets."""

import numpy as np
import pyarrow as pa

from wordodds.llm.minhash.signatures import ShingleSets, Similarity
from wordodds.llm.support.arrays import expand_ranges, lengths_to_offsets
from wordodds.llm.support.tasks import Columns


class PostingLists:
    """An inverted index from each signature key in a tile to the documents that contain it."""

    def __init__(self, signatures: np.ndarray):
        _, list_ids, self._lengths = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        self._lists = list_ids.reshape(signatures.shape).astype(np.int32)
        self._starts = lengths_to_offsets(self._lengths)
        self._members = np.argsort(self._lists, axis=None) // signatures.shape[1]

    def colliding(
        self, probe: int, eligible: np.ndarray, min_matches: int
    ) -> np.ndarray:
        """Return the eligible documents on at least ``min_matches`` of the probe's posting lists, most matches first.

        A qualifying document must appear outside the ``min_matches - 1`` longest lists, so only the remaining lists
        (the prefix) are merged. The long lists are never scanned: candidates are looked up in them directly (Li, Lu
        and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008).
        """
        probe_lists = self._lists[probe]
        by_length = np.argsort(self._lengths[probe_lists])
        prefix = probe_lists[by_length[: len(probe_lists) - min_matches + 1]]
        suffix_coords = by_length[len(probe_lists) - min_matches + 1 :]
        merged = self._members[
            expand_ranges(self._starts[prefix], self._lengths[prefix])
        ]
        counts = np.bincount(merged, minlength=len(eligible))
        candidates = np.flatnonzero(eligible & (counts > 0))
        matches = counts[candidates] + (
            self._lists[candidates][:, suffix_coords] == probe_lists[suffix_coords]
        ).sum(axis=1)
        order = np.argsort(-matches, kind="stable")
        return candidates[order[matches[order] >= min_matches]]


class IntersectionCounter:
    """Computes exact intersection sizes between one shingle set and many others."""

    def __init__(self, sets: ShingleSets):
        encoded = pa.array(sets.hashes).dictionary_encode()
        self._sets = sets
        self._codes = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def similar(self, probe: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to the probe meets the ``percent`` threshold."""
        offsets = self._sets.offsets
        sizes = self._sets.sizes
        probe_codes = self._codes[offsets[probe] : offsets[probe + 1]]
        self._marks[probe_codes] = True
        in_probe = self._marks[
            self._codes[expand_ranges(offsets[candidates], sizes[candidates])]
        ]
        self._marks[probe_codes] = False
        intersections = np.add.reduceat(
            in_probe, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * intersections
            >= percent * (sizes[probe] + sizes[candidates] - intersections)
        ]


def link_tile(tile: pa.Table, similarity: Similarity) -> Columns:
    """Find the ``component`` ids to merge within a tile, and return them as edges from an id to a smaller one.

    Rows that share a non-null ``side`` or are already connected are not compared. A group of near duplicates therefore
    costs about one verification per member, and the number of edges never exceeds the number of rows.
    """
    sets = similarity.shingle_sets(tile["text"].combine_chunks())
    posting_lists = PostingLists(similarity.signatures(sets))
    intersection_counter = IntersectionCounter(sets)
    initial_components = tile["component"].to_numpy()
    sides = np.arange(len(tile)) if tile["side"].null_count else tile["side"].to_numpy()
    components = initial_components.copy()
    sizes = sets.sizes
    percent = similarity.percent

    for probe in np.flatnonzero(sizes):
        passes_size_filter = 100 * np.minimum(
            sizes, sizes[probe]
        ) >= percent * np.maximum(sizes, sizes[probe])
        eligible = (
            passes_size_filter
            & (sides > sides[probe])
            & (components != components[probe])
        )
        if not eligible.any():
            continue
        candidates = posting_lists.colliding(probe, eligible, similarity.min_matches)
        batch_size = 4
        while len(candidates):
            matches = intersection_counter.similar(
                probe, candidates[:batch_size], percent
            )
            if len(matches):
                ids_to_merge = components[np.append(matches, probe)]
                components[np.isin(components, ids_to_merge)] = ids_to_merge.min()
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            candidates = candidates[components[candidates] != components[probe]]

    changed_rows = np.flatnonzero(components != initial_components)
    nodes, first_indices = np.unique(
        initial_components[changed_rows], return_index=True
    )
    return nodes, components[changed_rows][first_indices]
