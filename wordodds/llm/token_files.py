"""Bit-packed token file format with random access. Each token ID uses the minimum bit width for the vocabulary.

All integers are little-endian. File sections, in order:

========== ===========================================================================================
blocks     concatenated token IDs of all documents, `BLOCK_IDS` per block; blocks are byte-aligned
offsets    start offset of each block, then the end offset of the last block (64 bits each)
documents  per document: document ID (64 bits), cumulative token count (64 bits), ID validity flag
trailer    block count and document count (64 bits each), tokens per block, bit width, `MAGIC`
========== ===========================================================================================
"""

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

MAGIC = b"TOKPACK1"
BLOCK_IDS = 1 << 14

_TRAILER = struct.Struct("<QQII8s")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("has_id", "?")])


def id_bit_width(vocab_size: int) -> int:
    """Return the minimum number of bits needed to store any token ID below ``vocab_size``."""
    if not 0 < vocab_size <= 1 << 31:
        raise ValueError(f"a vocabulary has 1 to 2**31 ids, not {vocab_size}")
    return max((vocab_size - 1).bit_length(), 1)


def _lanes(
    groups: np.ndarray, bit_width: int
) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Yield a 64-bit view across all groups and a bit shift per lane. A group packs 8 IDs in ``bit_width`` bytes."""
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        yield groups[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], np.uint64(
            shift
        )


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack IDs into ``bit_width`` bits each, least significant bit first, zero-padded to a byte boundary."""
    padded = np.concatenate(
        (ids.astype(np.uint64), np.zeros(-len(ids) % 8, np.uint64))
    ).reshape(-1, 8)
    groups = np.zeros((len(padded), bit_width + 8), np.uint8)
    for lane, (words, shift) in enumerate(_lanes(groups, bit_width)):
        words |= padded[:, lane] << shift
    return groups[:, :bit_width].tobytes()[: -(-len(ids) * bit_width // 8)]


def unpack_bits(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` IDs from the output of `pack_bits`."""
    packed = np.frombuffer(data + bytes(-len(data) % bit_width), np.uint8).reshape(
        -1, bit_width
    )
    groups = np.zeros((len(packed), bit_width + 8), np.uint8)
    groups[:, :bit_width] = packed
    ids = np.empty((len(groups), 8), np.int32)
    for lane, (words, shift) in enumerate(_lanes(groups, bit_width)):
        ids[:, lane] = words >> shift & np.uint64((1 << bit_width) - 1)
    return ids.ravel()[:count]


class TokenWriter:
    """Streams a token file to the ``append`` callback, buffering less than one block of token IDs."""

    def __init__(self, append: Callable[[bytes], object], vocab_size: int):
        self._append = append
        self._vocab_size = vocab_size
        self._width = id_bit_width(vocab_size)
        self._pending = np.empty(0, np.int32)
        self._block_offsets = [0]
        self._documents = bytearray()
        self.n_documents = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append a batch of documents. Consecutive ``offsets`` delimit each document in ``token_ids``."""
        if (
            len(token_ids)
            and not 0 <= token_ids.min() <= token_ids.max() < self._vocab_size
        ):
            raise ValueError(
                f"token ids must be from 0 to {self._vocab_size - 1}, and not null"
            )
        entries = np.empty(len(doc_ids), _DOCUMENT)
        entries["doc_id"], entries["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        entries["end"] = self.n_tokens + offsets[1:]
        self._documents += entries.tobytes()
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate((self._pending, token_ids))
        while len(self._pending) >= BLOCK_IDS:
            self._write_block()

    def _write_block(self) -> None:
        block = pack_bits(self._pending[:BLOCK_IDS], self._width)
        self._append(block)
        self._block_offsets.append(self._block_offsets[-1] + len(block))
        self._pending = self._pending[BLOCK_IDS:]

    def finish(self) -> None:
        """Flush the last block, then write the offset table, document table and trailer."""
        if len(self._pending):
            self._write_block()
        self._append(np.array(self._block_offsets, "<i8").tobytes())
        self._append(bytes(self._documents))
        self._append(
            _TRAILER.pack(
                len(self._block_offsets) - 1,
                self.n_documents,
                BLOCK_IDS,
                self._width,
                MAGIC,
            )
        )


class TokenReader:
    """Reads arbitrary token ranges from a file, fetching only the blocks that overlap the range.

    ``doc_ids`` lists the documents. Document ``i`` spans token positions ``[starts[i], starts[i + 1])``.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        tables_end = file.size() - _TRAILER.size
        if tables_end < 0 or not (
            trailer := file.read_at(_TRAILER.size, tables_end)
        ).endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, self._block_ids, self.width, _ = _TRAILER.unpack(trailer)
        tables_size = 8 * (n_blocks + 1) + _DOCUMENT.itemsize * n_documents
        tables = file.read_at(tables_size, tables_end - tables_size)
        self._block_offsets = np.frombuffer(tables, "<i8", n_blocks + 1).tolist()
        entries = np.frombuffer(tables[8 * (n_blocks + 1) :], _DOCUMENT)
        self.doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
        self.starts = np.concatenate(([0], entries["end"]))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(
                f"{start} to {stop} is not within the file's {self.starts[-1]} ids"
            )
        if start == stop:
            return np.empty(0, np.int32)
        first_block = start // self._block_ids
        offsets = self._block_offsets[first_block : (stop - 1) // self._block_ids + 2]
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        blocks = [
            unpack_bits(
                data[block_start - offsets[0] : block_end - offsets[0]],
                self.width,
                self._block_ids,
            )
            for block_start, block_end in zip(offsets, offsets[1:])
        ]
        return np.concatenate(blocks)[
            start - first_block * self._block_ids : stop - first_block * self._block_ids
        ]

    def document(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at ``index`` in the file."""
        return self.read(self.starts[index], self.starts[index + 1])
