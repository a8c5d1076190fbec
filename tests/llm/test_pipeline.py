"""End-to-end tests for the corpus pipeline. All documents and PII are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_rows
from tests.llm import test_decontamination, test_minhash
from tests.llm.inputs import read_rows
from wordodds.storage import scratch
from wordodds.storage.local import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, doc int, n_rows int"


def generate_text(seed: int, num_words: int = 60) -> str:
    words = "the a of river stone garden window walks sings under over bright quiet morning letter table".split()
    return " ".join(random.Random(seed).choices(words, k=num_words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("pipeline")
    create_local_dataframe(
        spark, [(1, generate_text(99, 20))], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    create_local_dataframe(spark, [], SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def test_each_stage_handles_edge_case_rows(spark, tables, word_tokenizer):
    texts = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(1) + " again"),
        (3, None),
        (4, ""),
        (5, "12 34 !!"),
        (6, f"{generate_text(6)} {generate_text(99, 20)}"),
        (7, f"{generate_text(7)} jo@example.org"),
        (8, generate_text(8, 50_000)),
        (None, generate_text(9)),
    ]
    rows = [
        (doc_id, text, None if doc_id == 7 else "en", None, None, "own", 1, 2)
        for doc_id, text in texts
    ]
    docs, doc_ids_by_stage = create_local_dataframe(spark, rows, SCHEMA), []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.materialize(stage(spark, docs, tables))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 6, 7, 8],
        [0, 1, 6, 7, 8],
        [0, 1, 7, 8],
        [0, 1, 7, 8],
    ]

    expected_texts = {
        1: generate_text(1),
        7: f"{generate_text(7)} [EMAIL]",
        8: generate_text(8, 50_000),
        None: generate_text(9),
    }
    lengths = {7: len(expected_texts[7])}
    assert_rows(
        docs,
        [
            (doc_id, text, "en", None, lengths.get(doc_id), "own", 1, 2)
            for doc_id, text in expected_texts.items()
        ],
    )
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoded = corpus_pipeline.encode_tokens(spark, docs, tables).select(
        "doc_id", "token_ids"
    )
    assert_rows(
        encoded,
        [
            (doc_id, tokenizer.encode(text).ids)
            for doc_id, text in expected_texts.items()
        ],
    )


def test_empty_corpus_produces_no_rows(spark, tables):
    assert corpus_pipeline.run(spark, tables).collect() == []


def test_encodes_exactly_the_deduplicated_uncontaminated_documents(spark, small_tables):
    docs = read_rows(small_tables, "documents", "doc_id", "text")
    benchmark_items = read_rows(small_tables, "benchmark", "item_id", "text")
    deduplicated_ids = {
        row[0] for row in test_minhash.brute_force_groups(docs) if row[-1]
    }
    contaminated_ids = {
        row[0]
        for row in test_decontamination.brute_force_contamination(docs, benchmark_items)
        if row[-1]
    }
    assert_rows(
        corpus_pipeline.run(spark, small_tables).select("doc_id"),
        [(n,) for n in deduplicated_ids - contaminated_ids],
    )
