"""Skew-aware joins, and broadcast hints based on measured table size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from wordodds.operators.lookup import broadcast_limit
from wordodds.storage import scratch

# Hot groups use a broadcast join. These set the maximum number of hot groups and the minimum row count to qualify.
MAX_HOT_GROUPS = 20_000
MIN_HOT_ROWS = 64

# Estimated memory per row and per field in a broadcast hash table, including the overhead of building it.
_ROW_BYTES = 96
_FIELD_BYTES = 16


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table with size statistics collected at write time."""

    rows: DataFrame
    count: int
    size_in_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast limit."""
        return self.size_in_bytes <= broadcast_limit(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if the table is small, or unchanged for a shuffle join otherwise."""
        return broadcast(self.rows) if self.is_small else self.rows


def estimate_row_bytes(n_fields: int) -> int:
    """Estimate the size in bytes of a broadcast row with ``n_fields`` fixed-width fields."""
    return _ROW_BYTES + _FIELD_BYTES * n_fields


def store(df: DataFrame) -> MaterializedTable:
    """Materialize ``df`` to shared scratch storage and measure its size. Nested columns must be numeric arrays."""
    row_bytes = lit(estimate_row_bytes(len(df.columns))).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += coalesce(array_size(field.name), lit(0)) * _FIELD_BYTES
    materialized, totals = scratch.materialize_with_totals(
        df, count=F.count(lit(1)), size=F.sum(row_bytes)
    )
    return MaterializedTable(materialized, totals["count"], totals["size"] or 0)


def group_size() -> Column:
    """Return the ``n_rows`` aggregate that `skew_aware_join` uses to detect hot groups."""
    return F.count(lit(1)).alias("n_rows")


def skew_aware_join(
    df: DataFrame, groups: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Left-join per-group attributes onto ``df`` without shuffling a large group to a single task.

    ``groups`` has one row per ``join_key``, with the group size ``n_rows`` and the attributes. It is materialized
    eagerly. A hot group must hold at least 1 / `MAX_HOT_GROUPS` of the rows, which bounds their number. Hot groups
    are broadcast, and their rows are salted by ``salt_col`` in the shuffle join that handles the remaining groups.
    """
    groups, totals = scratch.materialize_with_totals(
        groups, total=F.sum("n_rows"), largest=F.max("n_rows")
    )
    hot_threshold = max((totals["total"] or 0) / MAX_HOT_GROUPS, MIN_HOT_ROWS)
    value_cols = [name for name in groups.columns if name != join_key]
    if (totals["largest"] or 0) < hot_threshold:
        return df.join(groups, join_key, "left").select(*df.columns, *value_cols)
    hot_groups = groups.filter(col("n_rows") >= hot_threshold).select(
        join_key, struct(*value_cols).alias("_hot")
    )
    # The salt is always zero but cannot be a literal: Spark would turn that into a filter and shuffle by the key alone.
    salted_groups = groups.select(
        join_key,
        least("n_rows", lit(0)).alias("_salt"),
        struct(*value_cols).alias("_other"),
    )
    joined = (
        df.join(broadcast(hot_groups), join_key, "left")
        .withColumn(
            "_salt", when(col("_hot").isNull(), 0).otherwise(xxhash64(salt_col))
        )
        .join(salted_groups, [join_key, "_salt"], "left")
    )
    return joined.select(
        *df.columns,
        *(
            coalesce(f"_hot.{name}", f"_other.{name}").alias(name)
            for name in value_cols
        ),
    )
