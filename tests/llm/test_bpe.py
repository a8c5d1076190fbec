"""Tests for byte-pair encoding, checked against the tokenizers library and a naive merge loop."""

import hashlib
import json
import struct
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows
from tests.helpers import physical_plan
from tests.llm.inputs import EDGE_CASE_TEXTS, read_rows
from wordodds.llm import bpe, queries, vocabulary
from wordodds.storage.local import create_local_dataframe

TEXT_FRAGMENTS = [
    *" \n\v\u00a0\u2009\u0301.,!'éàΣ7",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=12).map(
        "".join
    ),
    max_size=5,
)


@pytest.fixture(scope="module", params=["word_tokenizer", "byte_tokenizer"])
def tokenizer(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def library(tokenizer) -> Tokenizer:
    return Tokenizer.from_file(tokenizer)


@pytest.fixture(scope="module")
def definition(tokenizer) -> str:
    return Path(tokenizer).read_text()


@pytest.fixture(scope="module")
def codec(definition) -> bpe.Codec:
    return bpe.Codec(json.loads(definition))


def reference_token_ids(reference_tokenizer: Tokenizer, text: str | None) -> list[int]:
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.permutations([(0, 0), (0, 1), (1, 2), (3, 3), (3, 0), (4, 2), (2, 5)]),
)
def test_priority_queue_merge_matches_naive_merge(ids, pairs):
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    expected = list(ids)
    while candidates := [
        (merges[pair], index)
        for index, pair in enumerate(pairwise(expected))
        if pair in merges
    ]:
        (_, merged_id), index = min(candidates)
        expected[index : index + 2] = [merged_id]
    assert bpe.merge_symbols(ids, merges) == expected


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference_tokenizer(codec, library, definition, texts):
    expected = [reference_token_ids(library, text) for text in texts]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert (
        vocabulary.library_encoder(definition)(pa.array(texts, pa.string())).to_pylist()
        == expected
    )
    assert codec.decode(encoded).to_pylist() == [
        library.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_chunk_cache_eviction_does_not_change_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_CHUNKS", 3)
    for text in ("one two three four five", "six five one seven two"):
        assert codec.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(library, text)
        ]


def test_chunking_is_disabled_when_pre_tokens_span_spaces(byte_tokenizer):
    config = json.loads(Path(byte_tokenizer).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    assert not vocabulary.supports_chunked_encoding(config)
    texts = ["a  b   c", "", "it's . . . 1 2"]
    expected = [
        reference_token_ids(Tokenizer.from_str(json.dumps(config)), text)
        for text in texts
    ]
    assert bpe.Codec(config).encode(pa.array(texts)).to_pylist() == expected


def test_encode_and_decode_handle_edge_case_rows(spark, tokenizer, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (7, "twice"), (7, "twice")]
    schema = "doc_id bigint, text string, token_ids string, decoded int"
    docs_df = create_local_dataframe(spark, [(*row, "old", 1) for row in rows], schema)
    result_df = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).drop("text")
    encoded = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows]
    assert_rows(
        result_df,
        [
            (doc_id, ids, library.decode(ids, skip_special_tokens=False))
            for doc_id, ids in encoded
        ],
    )
    assert "Exchange" not in physical_plan(result_df)
    assert bpe.round_trip(docs_df.limit(0), tokenizer).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, word_tokenizer):
    df = create_local_dataframe(
        spark, [(None,), ([],), ([0, None, -1, 10**6, 1],)], "token_ids array<int>"
    )
    assert_rows(
        bpe.decode(df, word_tokenizer).select("decoded"), [("",), ("",), ('! "',)]
    )


def test_rejects_unsupported_tokenizer_options(spark, word_tokenizer, tmp_path):
    config = json.loads(Path(word_tokenizer).read_text())
    config["model"]["byte_fallback"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(
            create_local_dataframe(spark, [], "text string"),
            str(tmp_path / "tokenizer.json"),
        )


def test_job_digests_match_reference_tokenizer(spark, small_tables, word_tokenizer):
    reference = Tokenizer.from_file(word_tokenizer)
    expected = []
    for doc_id, text in read_rows(small_tables, "documents", "doc_id", "text"):
        ids = reference_token_ids(reference, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(queries.bpe_round_trip(spark, small_tables), expected)
