"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.comparison import assert_rows
from tests.helpers import NO_FULL_BROADCAST_CONF, physical_plan, settings
from tests.llm.inputs import generate_random_words, read_rows, get_shuffle_write_bytes
from wordodds.llm import decontamination, queries
from wordodds.llm.decontamination import drop_contaminated, find_contamination
from wordodds.operators.lookup import BROADCAST_LIMIT_SETTING
from wordodds.storage.local import create_local_dataframe

DOCS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"
REPORT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram, reports = defaultdict(set), []
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in set(docs):
        words = split_words(text)
        hit_offsets = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    hit_offsets.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        is_contaminated = bool(hit_offsets) and 20 * len(hit_offsets) >= len(words)
        reports.append(
            (
                doc_id,
                len(words),
                len(hit_offsets),
                sorted(map(str, matched_ids - {None})),
                is_contaminated,
            )
        )
    return reports


def make_edge_case_rows() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    passage = generate_random_words(20, 0)

    def make_random_text(n_words: int) -> str:
        return " ".join(rng.choices("ab", k=n_words))

    texts = [
        " ".join(passage),
        " ".join(passage[5:]),
        "Solo",
        "two WORDS",
        "É x_y",
        "one two three four",
        None,
        "?!",
    ]
    items = [
        *enumerate(texts + [make_random_text(16) for _ in range(30)]),
        (2, "solo"),
        (None, "nameless item"),
    ]
    texts = [
        None,
        "",
        "...",
        "solo",
        "SOLO, solo; two-words é x y É X Y",
        "one two three",
        "two three four one two three four",
        "a nameless item",
        " ".join(passage[:12]),
        "\n".join(passage[7:]).upper(),
        " ".join(passage[:13] + generate_random_words(247, 1)),
        " ".join(passage[:13] + generate_random_words(248, 1)),
        " ".join(generate_random_words(60_000, 2) + passage),
        *(make_random_text(rng.randrange(10, 200)) for _ in range(40)),
    ]
    return [
        *enumerate(texts),
        (3, "solo"),
        (3, "clean"),
        (None, "solo"),
        (None, "clean"),
    ], items


@pytest.mark.parametrize(
    "route", [{}, NO_FULL_BROADCAST_CONF], ids=["broadcast", "shuffle"]
)
def test_edge_case_rows_match_brute_force(spark, route):
    docs, items = make_edge_case_rows()
    with settings(spark, route):
        report_df = find_contamination(
            create_local_dataframe(spark, docs, DOCS),
            create_local_dataframe(spark, items, ITEMS),
        )
        assert_rows(
            report_df.select(REPORT_COLUMNS), brute_force_contamination(docs, items)
        )


def test_splitting_skewed_anchor_key_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MATCHES_PER_SHARE", 10)
    items = [(1, " ".join(generate_random_words(15, 0)))]
    docs = [
        (n, " ".join(generate_random_words(n % 7, n + 1) + [items[0][1]] * (n % 3)))
        for n in range(300)
    ]
    with settings(spark, NO_FULL_BROADCAST_CONF):
        report_df = find_contamination(
            create_local_dataframe(spark, docs, DOCS),
            create_local_dataframe(spark, items, ITEMS),
        )
        assert_rows(
            report_df.select(REPORT_COLUMNS), brute_force_contamination(docs, items)
        )


def test_benchmark_over_broadcast_limit_does_not_shuffle_corpus(spark):
    docs = [(n, " ".join(generate_random_words(1000, n))) for n in range(200)]
    items = [(n, " ".join(generate_random_words(60, n))) for n in range(20)]
    with settings(spark, NO_FULL_BROADCAST_CONF | {BROADCAST_LIMIT_SETTING: "15000"}):
        bytes_before = get_shuffle_write_bytes(spark)
        report_df = find_contamination(
            create_local_dataframe(spark, docs, DOCS),
            create_local_dataframe(spark, items, ITEMS),
        )
        assert physical_plan(report_df).count("SortMergeJoin") == 2
        assert_rows(
            report_df.select(REPORT_COLUMNS), brute_force_contamination(docs, items)
        )
    assert (
        get_shuffle_write_bytes(spark) - bytes_before
        < sum(len(text) for _, text in docs) / 4
    )


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [
        (1, "fine", "x"),
        (1, "fine", "x"),
        (2, "fine", "x"),
        (None, "fine", "x"),
        (3, None, "x"),
    ]
    docs_df = create_local_dataframe(
        spark,
        [*clean_rows, (2, "the answer", "x"), (None, "The answer!", "x")],
        f"{DOCS}, text_hash string",
    )
    assert_rows(
        drop_contaminated(
            docs_df, create_local_dataframe(spark, [(1, "the answer")], ITEMS)
        ),
        clean_rows,
    )


def test_empty_benchmark_produces_no_matches(spark):
    report_df = find_contamination(
        create_local_dataframe(spark, [(1, "some words")], DOCS),
        create_local_dataframe(spark, [], ITEMS),
    )
    assert_rows(report_df.select(REPORT_COLUMNS), [(1, 2, 0, [], False)])


def test_job_matches_brute_force_and_uses_no_python_udfs(spark, medium_tables):
    reports = brute_force_contamination(
        read_rows(medium_tables, "documents", "doc_id", "text"),
        read_rows(medium_tables, "benchmark", "item_id", "text"),
    )
    assert any(report[-1] for report in reports)
    result_df = queries.measure_contamination(spark, medium_tables)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(result_df)
    )
    assert_rows(
        result_df,
        [
            (*rest, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), flag)
            for *rest, ids, flag in reports
        ],
    )
