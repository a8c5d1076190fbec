"""Store a tokenized corpus as a directory of bit-packed files (see `token_files`), sorted by ascending ``doc_id``.

Tasks write the data files, then Spark commits a Parquet ``manifest`` with one row per file. Only files in the manifest
belong to the store, so failed or retried tasks are safe. Writing takes one shuffle, to range-partition by document ID.

Rows are not deduplicated. Null document IDs sort first, and ties are broken by content hash. Empty input produces a
store with no data files. Extra columns are ignored.
"""

import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from wordodds.llm.support.arrays import (
    batch_ranges,
    flat_lists,
    token_ids_to_bytes,
    list_array,
)
from wordodds.llm.support.output import AtomicTaskFile, create_folder, open_input
from wordodds.llm.support.tasks import (
    SLICE_SIZE,
    Columns,
    map_partitions,
    slice_batches,
    text_or_empty,
)
from wordodds.llm.token_files import TokenReader, TokenWriter, id_bit_width
from wordodds.llm.vocabulary import broadcast_definition, library_encoder
from wordodds.storage import files

# A task rolls over to a new file once the current one reaches this many tokens or documents.
FILE_TOKENS = 1 << 27
FILE_DOCUMENTS = 1 << 21

MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint"

# Converts a slice of the content column to flattened token IDs and per-row offsets.
ToIds = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _write_token_store(
    df: DataFrame,
    content: Column,
    to_ids: ToIds,
    path: str,
    vocab_size: int,
    file_tokens: int,
) -> None:
    id_bit_width(vocab_size)
    store_dir = create_folder(df.sparkSession, path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batch_iter = slice_batches(batches, "content", min(file_tokens, SLICE_SIZE))
        for file_index, first_batch in enumerate(batch_iter):
            with AtomicTaskFile(store_dir, file_index, ".tokens") as file:
                writer = TokenWriter(file.append, vocab_size)
                for batch in chain([first_batch], batch_iter):
                    writer.add(batch["doc_id"], *to_ids(batch["content"]))
                    if (
                        writer.n_tokens >= file_tokens
                        or writer.n_documents >= FILE_DOCUMENTS
                    ):
                        break
                writer.finish()
            yield [file.name], [writer.n_documents], [writer.n_tokens]

    # The last key only breaks ties between duplicate rows, so large groups of duplicates are spread across tasks.
    sort_keys = ["doc_id", "content_hash", "origin"]
    keyed_df = df.select(col("doc_id").cast("bigint"), content.alias("content"))
    keyed_df = keyed_df.withColumns(
        {"content_hash": xxhash64("content"), "origin": spark_partition_id()}
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "content")
    )
    map_partitions(sorted_df, write_files, MANIFEST_SCHEMA).write.parquet(
        f"{store_dir}/manifest"
    )


def write_token_ids(
    df: DataFrame, path: str, vocab_size: int, file_tokens: int = FILE_TOKENS
) -> None:
    """Write ``(doc_id, token_ids)`` to a new store. Null arrays count as empty; out-of-vocabulary IDs fail the job."""
    _write_token_store(
        df,
        col("token_ids").cast("array<int>"),
        flat_lists,
        path,
        vocab_size,
        file_tokens,
    )


def write_texts(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Encode whole texts ``(doc_id, text)`` with a ``tokenizer.json`` file, and store them in a new folder.

    Each document ends with ``end_id``, which is all that a null or empty text gets. The texts are encoded after the
    shuffle, because finding the ranges reads the rows an extra time.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_path)
    config = json.loads(definition.value)
    vocab_size = 1 + max(
        end_id,
        *config["model"]["vocab"].values(),
        *(token["id"] for token in config["added_tokens"]),
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, offsets = flat_lists(library_encoder(definition.value)(texts))
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    _write_token_store(
        docs, text_or_empty("text"), encode, path, vocab_size, file_tokens
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest (one row per file) and add ``start``, the total token count of all preceding files."""
    cumulative_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return manifest.withColumn(
        "start", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    )


def read_token_store(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    If ``as_bytes`` is set, ``token_ids`` is a binary value of little-endian uint32s instead of an array.
    """
    store_dir = files.qualify_path(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input(f"{store_dir}/{entry['file']}") as file:
                reader = TokenReader(file)
                for start, stop in batch_ranges(reader.starts, SLICE_SIZE):
                    offsets = reader.starts[start : stop + 1]
                    token_ids = list_array(
                        reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    metadata_columns = (
                        reader.doc_ids[start:stop],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                    )
                    yield *metadata_columns, (
                        token_ids_to_bytes(token_ids) if as_bytes else token_ids
                    )

    n_files = len(files.GlobMatches(spark, f"{store_dir}/*.tokens"))
    manifest = read_manifest(spark, path).repartition(max(n_files, 1))
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if as_bytes else 'array<int>'}"
    return map_partitions(manifest, read_files, schema)
