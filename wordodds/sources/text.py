"""Read and write text files as DataFrames of lines, with optional line numbers and byte offsets.

A path is a file or a folder of files; names starting with ``_`` or ``.`` are ignored. A file written in parallel may be
a ``file_name=NAME`` partition folder, whose part files are treated as a single file, ordered by name.

Large files are read in splits. Line numbers are assigned by counting the lines in each split, computing each split's
starting offset, and joining those offsets back to the lines, so no group of lines is larger than a split.
"""

import gzip
import io
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import compress

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    inline_outer,
    lit,
    octet_length,
    regexp_extract_all,
    rtrim,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from wordodds.operators.lookup import (
    LookupTable,
    build_lookup_table,
    materialize_with_metrics,
)
from wordodds.settings import default_settings
from wordodds.storage import files
from wordodds.storage.scratch import materialize

BYTE_ORDER_MARK = "\ufeff"
BYTE_ORDER_MARK_BYTES = 3
# For files larger than LARGE_FILE_BYTES, sample PROBED_BYTES from each end to detect the line endings.
LARGE_FILE_BYTES = 64 * 1024 * 1024
PROBED_BYTES = 1024 * 1024
PROBING_THREADS = 32
# Text writer options. Higher compression levels are much slower and save little space.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

_PRECEDING_SPLITS_WINDOW = "OVER (PARTITION BY file_name ORDER BY path, start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
# Identify each line's source split. Within a split, row IDs are consecutive and follow file order.
_SPLIT_METADATA_EXPRS = (
    "_metadata.file_path AS path",
    "_metadata.file_block_start AS start",
    "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) AS split",
    "monotonically_increasing_id() AS row",
)


def source_file_name() -> Column:
    """Return the decoded name of each row's source file. Spark reports it percent-encoded."""
    name = "_metadata.file_name"
    return expr(
        f"if(contains({name}, '%'), url_decode(replace({name}, '+', '%2B')), {name})"
    )


def _scan(
    spark: SparkSession, path: str, folder_column: str | None = None, **options: str
) -> DataFrame:
    """Read lines as in `read_lines`, keeping the ``_metadata`` column."""
    # Declare partition columns as strings; otherwise type inference would read 007 as the number 7.
    partition_cols = (
        [folder_column]
        if folder_column and files.GlobMatches(spark, f"{path}/{folder_column}=*")
        else []
    )
    if files.GlobMatches(spark, f"{path}{'/*' * len(partition_cols)}/file_name=*"):
        partition_cols.append("file_name")
    schema = ", ".join(f"{name} string" for name in ("value", *partition_cols))
    df = spark.read.schema(schema).options(**options).text(path)
    # Prefix the file name with any other partition folders to keep names unique.
    folders = [
        concat(lit(f"{name}="), df[name])
        for name in df.columns
        if name not in ("value", *partition_cols)
    ]
    name = (
        expr("nvl(file_name, '')")
        if "file_name" in partition_cols
        else source_file_name()
    )
    columns = [
        concat_ws("/", *folders, name).alias("file_name"),
        col("value").alias("line"),
        "_metadata",
    ]
    if folder_column in partition_cols:
        columns.insert(0, expr(f"nvl({folder_column}, '') AS {folder_column}"))
    elif folder_column:
        columns.insert(0, lit(path.rstrip("/").rpartition("/")[2]).alias(folder_column))
    return df.where("NOT startswith(_metadata.file_name, '_')").select(*columns)


def read_lines(
    spark: SparkSession, path: str, folder_column: str | None = None
) -> DataFrame:
    """Read each ``line`` with its ``file_name``. Lines end at LF, CR or CRLF; a leading byte order mark is dropped.

    If ``folder_column`` is set, for example to ``run_name``, that column is populated from the ``run_name=NAME``
    partition folders under the path. If there are none, it holds the base name of the path.
    """
    return _scan(spark, path, folder_column).drop("_metadata")


def _compute_split_offsets(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per split, with the ``row_shift`` that converts its row IDs to line numbers."""
    return (
        lines.groupBy("file_name", "path", "start", "split")
        .agg(expr("min(row) AS first_row"), expr("count(*) AS n_lines"), *extra_aggs)
        .withColumn(
            "row_shift",
            expr(f"nvl(sum(n_lines) {_PRECEDING_SPLITS_WINDOW}, 0) + 1 - first_row"),
        )
    )


def _read_lines_with_split_metadata(spark: SparkSession, path: str) -> DataFrame:
    return _scan(spark, path).selectExpr("file_name", "line", *_SPLIT_METADATA_EXPRS)


def _add_line_numbers(lines: DataFrame, flagged: Column) -> tuple[DataFrame, int]:
    offsets = _compute_split_offsets(lines, count_if(flagged).alias("n_flagged")).drop(
        "file_name", "path", "start"
    )
    splits, metrics = materialize_with_metrics(
        offsets, "split", width=4, n_flagged=expr("nvl(sum(n_flagged), 0)")
    )
    line_number = """if(row - first_row BETWEEN 0 AND n_lines - 1, row + row_shift,
        raise_error('the files have changed since their lines were counted')) AS line_number"""
    return (
        _join_splits(lines, splits).selectExpr("file_name", line_number, "line"),
        metrics["n_flagged"],
    )


def _join_splits(lines: DataFrame, splits: LookupTable) -> DataFrame:
    """Join split offsets to the lines. The lines are shuffled only if ``splits`` is too large to broadcast."""
    return lines.join(splits.hinted(), "split", "left")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as in `read_lines`, adding a 1-based ``line_number`` within each file.

    The lines are materialized because a later scan might split the files differently.
    """
    return _add_line_numbers(
        materialize(_read_lines_with_split_metadata(spark, path)), lit(False)
    )[0]


@contextmanager
def numbered_lines(
    spark: SparkSession, path: str, flagged: Column
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the lines of `read_numbered_lines`, without materializing them, and the count matching ``flagged``.

    Use the DataFrame only inside the context, which pins scan parallelism to keep splits stable as executors change.
    """
    with default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        yield _add_line_numbers(_read_lines_with_split_metadata(spark, path), flagged)


def _has_cr_endings(spark: SparkSession, name: str, size: int) -> bool:
    """Return whether both ends of a file contain CR but no LF. A short initial read rules out most files."""
    if b"\n" in files.read_range(spark, name, 0, PROBED_BYTES // 256):
        return False
    samples = (
        files.read_range(spark, name, start, PROBED_BYTES)
        for start in (0, size - PROBED_BYTES)
    )
    return all(b"\r" in sample and b"\n" not in sample for sample in samples)


def _find_large_files_with_cr_endings(spark: SparkSession, path: str) -> list[str]:
    """Find CR-delimited files too large to read as one record. This costs about as much as listing the folder."""
    if (
        files.exists(spark, path)
        and files.size_in_bytes(spark, path) <= LARGE_FILE_BYTES
    ):
        return []
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .where(col("length") > LARGE_FILE_BYTES)
    )
    large_files = listing.select("_metadata.file_path", "path", "length").collect()
    with ThreadPoolExecutor(PROBING_THREADS) as pool:
        cr_mask = pool.map(
            lambda file: _has_cr_endings(spark, file.path, file.length), large_files
        )
    return [file.file_path for file in compress(large_files, cr_mask)]


def _read_lines_with_byte_lengths(
    spark: SparkSession, path: str, separator: str, is_chosen: Column
) -> DataFrame:
    """Read the selected files' lines with their ``n_bytes``, of which ``lead`` bytes belong to the previous line.

    Records are split only on ``separator``, so other line endings stay in the data and their bytes can be counted.
    """
    terminator = lit(separator)
    # When splitting on CR, the LF of a CRLF appears at the start of the next record.
    leading_lf = col("line").startswith("\n").cast("int")
    terminated_lines = regexp_extract_all(
        concat(substr("line", leading_lf + 1), terminator),
        lit(r"[^\r\n]*+(?:\r\n|\r|\n)"),
        0,
    )

    def build_line_struct(line: Column, n_bytes: Column, lead_bytes: Column) -> Column:
        return struct(
            line.alias("line"),
            (n_bytes + lead_bytes).alias("n_bytes"),
            lead_bytes.alias("lead"),
        )

    def parse_terminated_line(line: Column, index: Column) -> Column:
        return build_line_struct(
            rtrim(line, lit("\r\n")),
            octet_length(line),
            when(index == 0, leading_lf).otherwise(0),
        )

    is_single_line = ~col("line").contains("\r\n".replace(separator, ""))
    single_line = array(
        build_line_struct(col("line"), octet_length("line") + 1, lit(0))
    )
    lines = when(is_single_line, single_line).otherwise(
        transform(terminated_lines, parse_terminated_line)
    )
    return (
        _scan(spark, path, lineSep=separator)
        .where(is_chosen)
        .select("file_name", "_metadata", inline_outer(lines))
        .selectExpr(
            "file_name",
            "line",
            "n_bytes",
            "lead",
            "_metadata.file_size",
            *_SPLIT_METADATA_EXPRS,
        )
    )


def read_lines_with_offsets(
    spark: SparkSession, path: str, beginning: Column | None = None
) -> DataFrame:
    """Read each ``line`` with its ``line_number``, ``byte_offset`` and ``position_id`` (file name and offset).

    Lines match the file content at their offsets exactly, so a byte order mark (BOM) is preserved. Offsets are running
    totals, which requires sorting each split. ``beginning`` can truncate ``line`` to a prefix before the shuffle.
    """
    cr_files = _find_large_files_with_cr_endings(spark, path)
    is_cr_file = col("_metadata.file_path").isin(cr_files)
    lines = _read_lines_with_byte_lengths(spark, path, "\n", ~is_cr_file)
    if cr_files:
        lines = lines.union(
            _read_lines_with_byte_lengths(spark, path, "\r", is_cr_file)
        )
    materialized = materialize(
        lines if beginning is None else lines.withColumn("line", beginning)
    )

    # The reader strips the BOM, so infer it from the gap between the file size and the bytes counted. The gap is the
    # BOM's length, or one less if the last line was counted with a terminator that it does not have.
    missing_bytes = col("file_size") - F.sum("n_bytes").over(
        Window.partitionBy("file_name", "path")
    )
    has_bom = (col("start") == 0) & missing_bytes.between(
        BYTE_ORDER_MARK_BYTES - 1, BYTE_ORDER_MARK_BYTES
    )
    splits = (
        _compute_split_offsets(
            materialized,
            expr("sum(n_bytes) AS n_bytes"),
            expr("max(file_size) AS file_size"),
        )
        .withColumn("mark_bytes", when(has_bom, BYTE_ORDER_MARK_BYTES).otherwise(0))
        .withColumn(
            "bytes_before",
            expr(f"sum(n_bytes + mark_bytes) {_PRECEDING_SPLITS_WINDOW}"),
        )
        .select("split", "first_row", "row_shift", "mark_bytes", "bytes_before")
    )
    offset_in_split = "sum(n_bytes) OVER (PARTITION BY split ORDER BY row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    bom_prefix = when(
        expr("mark_bytes > 0 AND row = first_row"), BYTE_ORDER_MARK
    ).otherwise("")
    return (
        _join_splits(materialized, build_lookup_table(splits, "split", width=4))
        .withColumn(
            "byte_offset",
            expr(
                f"nvl(bytes_before, 0) + nvl(mark_bytes + {offset_in_split}, 0) + lead"
            ),
        )
        .select(
            "file_name",
            expr("row + row_shift AS line_number"),
            "byte_offset",
            concat_ws(":", "file_name", "byte_offset").alias("position_id"),
            concat(bom_prefix, "line").alias("line"),
        )
    )


def check_num_files(num_files: int | None) -> None:
    """Raise `ValueError` unless the number of output files is positive or None."""
    if num_files is not None and num_files < 1:
        raise ValueError(f"the number of files must be at least 1, not {num_files}")


def repartition_for_output(
    rows: DataFrame, num_files: int | None, by: Sequence[str] = ()
) -> DataFrame:
    """Hash-partition ``rows`` into ``num_files`` partitions. If it is None, keep the existing partitioning.

    By default, the key is every non-double column. A sum of doubles may differ in its last digit when recomputed
    after a failure, and a row that changed partition as a result could be duplicated or lost.
    Pass ``by`` to partition on a subset of columns, so that rows with the same key are co-located.
    """
    check_num_files(num_files)
    if num_files is None:
        return rows
    return rows.repartition(
        num_files, *(by or [name for name, dtype in rows.dtypes if dtype != "double"])
    )


def write_lines(
    rows: DataFrame,
    line: Column,
    path: str,
    num_files: int | None = None,
    folder_column: str | None = None,
    *,
    by: Sequence[str] = (),
    compressed: bool = False,
) -> None:
    """Write each row's ``line`` to a new folder, optionally partitioned by ``folder_column``.

    ``line`` is evaluated after `repartition_for_output`. If ``compressed`` is set, the files are gzipped;
    `read_lines` can read them, but with only one task per file.
    """
    partition_cols = [folder_column] if folder_column else []
    options, suffix, empty_content = (
        (GZIP_OPTIONS, "txt.gz", gzip.compress(b"")) if compressed else ({}, "txt", b"")
    )
    repartition_for_output(rows, num_files, by).select(
        line, *partition_cols
    ).write.options(**options).partitionBy(*partition_cols).text(path)
    _pad_with_empty_files(
        rows.sparkSession, path, folder_column, num_files, suffix, empty_content
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    num_files: int | None = None,
    folder_column: str | None = None,
) -> None:
    """Write ``rows`` as Parquet, with the same file layout as `write_lines`."""
    partition_cols = [folder_column] if folder_column else []
    repartition_for_output(rows, num_files).write.partitionBy(*partition_cols).parquet(
        path
    )
    empty_parquet = io.BytesIO()
    pq.write_table(
        to_arrow_schema(rows.drop(*partition_cols).schema).empty_table(), empty_parquet
    )
    _pad_with_empty_files(
        rows.sparkSession,
        path,
        folder_column,
        num_files,
        "parquet",
        empty_parquet.getvalue(),
    )


def _pad_with_empty_files(
    spark: SparkSession,
    path: str,
    folder_column: str | None,
    num_files: int | None,
    suffix: str,
    content: bytes,
) -> None:
    """Pad each output folder to ``num_files`` with empty files, since Spark writes none for empty partitions."""
    if num_files is None:
        return
    for name in (
        files.GlobMatches(spark, f"{path}/{folder_column}=*")
        if folder_column
        else ["."]
    ):
        for index in range(
            len(files.GlobMatches(spark, f"{path}/{name}/part-*")), num_files
        ):
            files.write_bytes(
                spark, f"{path}/{name}/part-empty-{index:05d}.{suffix}", content
            )
