"""Tests for MinHash near-duplicate detection against exact all-pairs similarity."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_rows
from tests.llm.inputs import (
    generate_random_words,
    read_rows,
    reference_connected_components,
)
from wordodds.llm import queries
from wordodds.llm.minhash import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from wordodds.llm.minhash.collisions import PostingLists
from wordodds.storage.local import create_local_dataframe

SCHEMA = "doc_id bigint, text string"


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [entry for entry in shingle_sets if entry[0] is not None and entry[1]]
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 7 * len(a & b) >= 3 * (len(a) + len(b))
    )
    roots = reference_connected_components((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, len(doc_shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    ]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"e{rng.randrange(3)}"
    return edited


@given(
    st.lists(st.text("aAbÉé \t\n\v\f\r\x1c\u00a0", max_size=30), min_size=2, max_size=4)
)
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts):
    shingle_sets = Similarity().shingle_sets(pa.array(texts))
    first, second, *_ = np.split(shingle_sets.hashes, shingle_sets.offsets[1:])
    assert shingle_sets.sizes.tolist() == [len(shingles(text)) for text in texts]
    assert len(np.intersect1d(first, second)) == len(
        shingles(texts[0]) & shingles(texts[1])
    )


def test_signature_matches_follow_binomial_distribution():
    similarity, texts = Similarity(), []
    for seed in range(2000):
        words = generate_random_words(24, seed)
        texts += " ".join(words), " ".join(words[:19])
    signatures = similarity.signatures(similarity.shingle_sets(pa.array(texts)))
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert abs(matches.mean() - 96) < 0.5 and abs(matches.std() - 24**0.5) < 0.3
    assert 64 < similarity.min_matches < matches.min()


def test_prefix_filter_finds_all_documents_meeting_collision_threshold():
    signatures = np.random.default_rng(0).geometric(0.6, (200, 12)) + 100 * np.arange(
        12
    )
    posting_lists = PostingLists(signatures)
    for probe in range(20):
        expected = np.flatnonzero((signatures == signatures[probe]).sum(axis=1) >= 7)
        assert (
            sorted(posting_lists.colliding(probe, np.ones(200, bool), 7))
            == expected.tolist()
        )


def test_small_blocks_match_brute_force_on_dense_clusters_chains_and_boilerplate(
    spark, without_whole_broadcasts
):
    rng = random.Random(0)
    original = generate_random_words(80, 1)
    boilerplate = generate_random_words(60, 2)
    chain_words = generate_random_words(200, 3)
    variant = original[:64] + generate_random_words(16, 4)
    texts = [
        *(apply_random_edits(original, rng.randrange(5), rng) for _ in range(250)),
        *(apply_random_edits(variant, rng.randrange(3), rng) for _ in range(80)),
        original[:72] + variant[72:],
        *(
            boilerplate + generate_random_words(rng.randrange(5, 40), seed)
            for seed in range(10, 130)
        ),
        *(chain_words[start : start + 60] for start in range(0, 140, 7)),
        *(generate_random_words(30, seed) for seed in range(200, 260)),
    ]
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), map(" ".join, texts)))
    assert_rows(
        near_duplicate_classes(
            create_local_dataframe(spark, rows, SCHEMA), block_weight=12_000
        ),
        brute_force_groups(rows),
    )


def test_near_duplicate_classes_handles_edge_cases(spark):
    words = generate_random_words(104, 0)
    long_doc_words = generate_random_words(200_000, 1)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    texts += map(
        " ".join, (words, words[:79], words[26:], long_doc_words, long_doc_words[1000:])
    )
    duplicate_id_rows = [
        (30, "x y"),
        (30, "x y"),
        (31, "p q"),
        (32, "p q"),
        (32, "r"),
        (33, "r"),
    ]
    rows = [*enumerate(texts), (None, "one two"), *duplicate_id_rows]
    docs = create_local_dataframe(
        spark,
        [(*row, "old", 1) for row in rows],
        f"{SCHEMA}, digest string, component int",
    )
    actual = near_duplicate_classes(docs).collect()
    assert_rows(actual, brute_force_groups(rows))
    assert [
        row.component_id
        for row in sorted(row for row in actual if row.doc_id in (11, 12, 13))
    ] == [11, 11, 13]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    expected = [
        (1, "a b", "x"),
        (3, "c", "x"),
        (4, "d", "y"),
        (5, None, "x"),
        (6, None, "x"),
        (None, "a b", "x"),
    ]
    duplicates = [(2, "A b", "x"), (2, "A b", "x"), (3, "c", "x"), (4, "e", "x")]
    assert_rows(
        drop_near_duplicates(
            create_local_dataframe(
                spark, duplicates + expected, f"{SCHEMA}, kept string"
            )
        ),
        expected,
    )


def test_job_matches_brute_force_despite_injected_failures(spark, small_tables, losses):
    expected = brute_force_groups(
        read_rows(small_tables, "documents", "doc_id", "text")
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows(queries.group_near_duplicates(spark, small_tables), expected)
    assert losses
