"""Ordered computations over groups that are too large for one task, such as all documents of a class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    first,
    floor,
    isnotnull,
    spark_partition_id,
)

from wordodds.functions import ColumnOrName
from wordodds.storage.scratch import materialize

# A group's partial aggregates are first merged in this many shards, so that no single task has to read them all.
MERGE_SHARDS = 256


def merge_shard() -> Column:
    """Return the ``shard`` key for two-stage aggregation, derived from the current partition ID."""
    return (spark_partition_id() % MERGE_SHARDS).alias("shard")


def first_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group, ranked from 1 in ``place``. Each task shuffles only its local top ``k``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def sharded_top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Apply `first_k_per_group` within each shard and then across shards, for a few very large groups."""
    shard_top_k = first_k_per_group(
        df.select("*", merge_shard()), [group_col, "shard"], order_by, k
    )
    return first_k_per_group(
        shard_top_k.drop("shard", "place"), [group_col], order_by, k
    )


def with_descending_running_totals(
    df: DataFrame,
    group_col: str,
    order_col: str,
    value_cols: Sequence[str],
    bucket_width: float,
) -> DataFrame:
    """Add ``running_<value>``, in descending ``order_col`` order, and ``total_<value>`` for each of ``value_cols``.

    ``order_col`` must be numeric and unique within its group. Groups are split into range buckets of ``bucket_width``.
    Each bucket is summed independently, starting from an offset row that holds the totals of all higher buckets.
    """
    bucketed = materialize(df.withColumn("range", floor(col(order_col) / bucket_width)))
    bucket_window = Window.partitionBy(group_col).orderBy(desc("range"))
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(group_col, "range")
        .agg(*(F.sum(value).alias(value) for value in value_cols))
        .select(
            group_col,
            "range",
            *(F.sum(value).over(preceding_window).alias(value) for value in value_cols),
            *(
                F.sum(value).over(full_window).alias(f"total_{value}")
                for value in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(group_col, "range")
        .orderBy(desc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{value}": F.sum(value).over(running_window) for value in value_cols
    }
    group_totals = {
        f"total_{value}": first(f"total_{value}").over(running_window)
        for value in value_cols
    }
    return (
        bucketed.unionByName(offsets, allowMissingColumns=True)
        .withColumns(running_totals | group_totals)
        .filter(isnotnull(order_col))
        .drop("range")
    )
