"""Tests for bit-packed token files and the token store."""

import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows
from tests.helpers import settings
from tests.llm.inputs import EDGE_CASE_TEXTS, NO_COALESCE_CONF, read_rows
from wordodds.llm import queries, token_store
from wordodds.llm.token_files import (
    BLOCK_IDS,
    TokenReader,
    TokenWriter,
    id_bit_width,
    pack_bits,
    unpack_bits,
)
from wordodds.storage.local import create_local_dataframe


def add_start_offsets(documents: list[tuple]) -> list[tuple]:
    starts = accumulate((len(ids) for _, ids in documents), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(documents, starts)
    ]


def encode_documents(tokenizer_path: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return add_start_offsets(
        [(doc_id, [*encoding.ids, 0]) for (doc_id, _), encoding in zip(rows, encodings)]
    )


def test_id_bit_width_is_minimal():
    assert [
        id_bit_width(size) for size in (1, 2, 3, 32_000, 50_257, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]


@given(st.integers(1, 31), st.lists(st.integers(0, 2**31 - 1), max_size=40))
def test_bit_packing_matches_little_endian_integer_and_round_trips(width, numbers):
    ids = [number % 2**width for number in numbers]
    packed = pack_bits(np.array(ids, np.int32), width)
    number = sum(value << index * width for index, value in enumerate(ids))
    assert packed == number.to_bytes((len(ids) * width + 7) // 8, "little")
    assert unpack_bits(packed, width, len(ids)).tolist() == ids


def test_reader_supports_random_access():
    ids = np.random.default_rng(0).integers(0, 100_000, 3 * BLOCK_IDS + 5, np.int32)
    buffer = io.BytesIO()
    writer = TokenWriter(buffer.write, 100_000)
    writer.add(pa.array([None, 4]), ids[:10], np.array([0, 0, 10]))
    writer.add(pa.array([9]), ids[10:], np.array([0, len(ids) - 10]))
    writer.finish()
    assert 0 < len(buffer.getvalue()) - len(ids) * 17 / 8 < 150

    reader = TokenReader(pa.BufferReader(buffer.getvalue()))
    assert (reader.width, reader.doc_ids.to_pylist()) == (17, [None, 4, 9])
    assert reader.document(1).tolist() == ids[:10].tolist()
    for start, stop in (
        (0, len(ids)),
        (7, 7),
        (BLOCK_IDS - 1, BLOCK_IDS + 1),
        (BLOCK_IDS, 2 * BLOCK_IDS),
    ):
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.read(0, len(ids) + 1)
    with pytest.raises(ValueError, match="complete"):
        TokenReader(pa.BufferReader(buffer.getvalue()[:-1]))


@pytest.mark.parametrize("wrong", [-1, 8, np.nan])
def test_writer_rejects_out_of_vocabulary_id(wrong):
    with pytest.raises(ValueError, match="from 0 to 7"):
        TokenWriter(io.BytesIO().write, 8).add(
            pa.array([1]), np.array([3, wrong]), np.array([0, 2])
        )


def test_token_ids_round_trip_in_order_across_multiple_files(spark, tmp_path):
    rows = [
        (None, [5]),
        (-3, None),
        (0, []),
        *[(1, [7, 7])] * 20,
        *((n, list(range(n))) for n in range(2, 60)),
    ]
    schema = "doc_id int, token_ids array<int>, content string"
    df = create_local_dataframe(
        spark, [(*row, "old") for row in reversed(rows)], schema
    )
    store_dir = tmp_path / "a store %20"
    with settings(spark, NO_COALESCE_CONF):
        token_store.write_token_ids(df, str(store_dir), vocab_size=60, file_tokens=200)
    token_files = sorted(store_dir.glob("*.tokens"))
    assert len(token_files) > 3

    # An orphan file from a failed task is not in the manifest, so the reader ignores it.
    (store_dir / "part-000000-00000-orphan.tokens").write_bytes(
        token_files[0].read_bytes()
    )
    expected = add_start_offsets([(doc_id, ids or []) for doc_id, ids in rows])
    assert_rows(token_store.read_token_store(spark, str(store_dir)), expected)
    with pytest.raises(FileExistsError):
        token_store.write_token_ids(df, str(store_dir), vocab_size=60)


@pytest.mark.parametrize(
    "rows", [list(enumerate(EDGE_CASE_TEXTS)), []], ids=["odd", "empty"]
)
def test_write_texts_matches_reference_tokenizer(spark, tmp_path, byte_tokenizer, rows):
    docs = create_local_dataframe(spark, rows, "doc_id bigint, text string")
    token_store.write_texts(docs, str(tmp_path / "store"), byte_tokenizer, end_id=0)
    assert_rows(
        token_store.read_token_store(spark, str(tmp_path / "store")),
        encode_documents(byte_tokenizer, rows),
    )


def test_job_reports_offsets_and_checksums_despite_injected_failures(
    spark, small_tables, byte_tokenizer, losses
):
    documents = encode_documents(
        byte_tokenizer, sorted(read_rows(small_tables, "documents", "doc_id", "text"))
    )
    expected = [
        (*index_entry, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *index_entry, ids in documents
    ]
    assert_rows(queries.pack_token_ids(spark, small_tables), expected)
    assert losses
