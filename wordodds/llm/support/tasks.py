"""Helpers for running NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline_outer,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordodds.llm.support.arrays import batch_ranges, flat_bytes, flat_lists
from wordodds.storage.package import ship_package

# Maximum text bytes or list elements that a task processes at a time. A single oversized value is not split.
SLICE_SIZE = 1 << 21

# Size limit for Arrow batches sent to Python. Replaces Spark's 64 MB default unless the session sets its own.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6_000_000

# One Arrow array, NumPy array or list for each column of a result.
Columns = Sequence[Iterable]


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def slice_bounds(
    values: pa.Array, max_size: int = SLICE_SIZE, max_rows: int | None = None
) -> Iterator[slice]:
    """Split an array of strings or lists into slices of bounded total length."""
    _, offsets = (
        flat_lists(values) if pa.types.is_list(values.type) else flat_bytes(values)
    )
    return (
        slice(start, stop) for start, stop in batch_ranges(offsets, max_size, max_rows)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the total length of ``column`` in each batch is bounded."""
    for batch in batches:
        for bounds in slice_bounds(batch[column], max_size):
            yield batch[bounds]


def iter_rows(
    batches: Iterable[pa.RecordBatch], largest_column: str
) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting one bounded slice at a time."""
    for batch in slice_batches(batches, largest_column):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_computed_columns(
    rows: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``, computed from slices of a string or array column.

    Only ``input_col`` is serialized to Python. Existing columns with the same names are replaced; all others are kept.
    """
    _configure_arrow_batch_size(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for bounds in slice_bounds(values):
                yield _record_batch(
                    compute(values[bounds]), arrow_schema
                ).to_struct_array()
        # The Python worker outlives the task, so release memory that the JVM may need while the worker is idle.
        pa.default_memory_pool().release_unused()

    # Inlining the struct expands all its fields at once and prevents downstream filters from re-evaluating the UDF.
    output_names = {name.lower() for name in arrow_schema.names}
    passthrough_cols = [
        rows["`" + name.replace("`", "``") + "`"]
        for name in rows.columns
        if name.lower() not in output_names
    ]
    return rows.select(*passthrough_cols, inline_outer(array(compute_udf(input_col))))


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to the record batches of each partition, producing any number of rows."""
    _configure_arrow_batch_size(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            _record_batch(columns, arrow_schema) for columns in compute(batches)
        ),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to any number of rows. A group is held in memory, so the caller must bound its size."""
    _configure_arrow_batch_size(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_record_batch(compute(group), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(process_group, schema)
