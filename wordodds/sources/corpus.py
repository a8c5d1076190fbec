"""Readers for labelled corpora."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    monotonically_increasing_id,
    spark_partition_id,
)

from wordodds.sources.layouts import corpus_fields, parse_corpus_lines
from wordodds.sources.tables import CORPUS_LINES_SCHEMA, repartition_if_low_parallelism
from wordodds.sources.text import (
    read_lines,
    read_numbered_lines,
    read_lines_with_offsets,
)

FILE_FORMATS = ("text", "parquet")
# Size of the ID range that monotonically_increasing_id reserves for each partition.
ROWS_PER_TASK = 1 << 33


def validate_format(file_format: str) -> None:
    """Raise `ValueError` if the format is not one of `FILE_FORMATS`."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the format must be one of {FILE_FORMATS}, not {file_format!r}"
        )


def read_corpus(
    spark: SparkSession,
    path: str,
    file_format: str = "text",
    set_aside: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Read ``doc_id``, ``labels`` and ``body`` from text files, or from a table of ``doc_id``, ``file_name``, ``line``.

    Malformed lines raise an error unless ``set_aside`` specifies a new quarantine directory. For text files, the
    document ID is the file name and line number, so duplicate lines remain separate documents. Training needs no IDs
    and can skip line numbering with ``with_ids=False``. Validation and numbering require extra scans, which
    `open_corpus` avoids.
    """
    validate_format(file_format)
    if file_format == "parquet":
        lines = spark.read.schema(CORPUS_LINES_SCHEMA).parquet(path)
        corpus = repartition_if_low_parallelism(
            parse_corpus_lines(lines).accept(set_aside), path
        )
    elif with_ids:
        numbered_df = parse_corpus_lines(read_numbered_lines(spark, path)).accept(
            set_aside
        )
        corpus = numbered_df.withColumn(
            "doc_id", concat_ws(":", "file_name", "line_number")
        )
    else:
        corpus = parse_corpus_lines(read_lines(spark, path)).accept(set_aside)
    return (
        corpus.select("doc_id", "labels", "body")
        if with_ids
        else corpus.select("labels", "body")
    )


@contextmanager
def open_corpus(
    spark: SparkSession,
    path: str,
    file_format: str = "text",
    set_aside: str | None = None,
) -> Iterator[DataFrame]:
    """Yield a corpus like `read_corpus`, validating it as part of the job run inside the ``with`` block.

    Valid input is scanned only by that job and is not copied. For text files, the document ID is the file name,
    partition ID and 1-based row number within the partition. It is unique and stable across task retries, but depends
    on how the files are split.
    """
    validate_format(file_format)
    if file_format == "parquet":
        lines = spark.read.schema(CORPUS_LINES_SCHEMA).parquet(path)
    else:
        row_number = monotonically_increasing_id() % ROWS_PER_TASK + 1
        doc_id = concat_ws(":", "file_name", spark_partition_id(), row_number)
        lines = read_lines(spark, path).withColumn("doc_id", doc_id)
    with parse_corpus_lines(lines).screened(set_aside) as valid_df:
        corpus = valid_df.select("doc_id", "labels", "body")
        yield (
            repartition_if_low_parallelism(corpus, path)
            if file_format == "parquet"
            else corpus
        )


def read_document_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's ``line_number``, ``byte_offset``, ``position_id`` and ``labels`` (null for malformed lines)."""
    return read_lines_with_offsets(
        spark, path, corpus_fields()["labels"]
    ).withColumnRenamed("line", "labels")
