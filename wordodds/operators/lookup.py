"""Lookup joins on a heavily skewed key, such as a token.

A table whose measured size is within the broadcast limit is broadcast in full. For a larger table, only the hot keys
are broadcast, within the same limit, and the remaining cold keys use a shuffle join. This avoids sending a hot key to
a single task, and most lookups need no shuffle. Both join strategies return the same rows.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat, expr, lit, xxhash64

from wordodds.functions import ColumnOrName
from wordodds.functions.arrays import elementwise
from wordodds.operators.documents import occurrences
from wordodds.storage.scratch import Store, materialize, materialize_with_totals

BROADCAST_LIMIT_SETTING = "spark.wordodds.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
# Per-row overhead in a broadcast hash table, on top of two copies of the key and 8 bytes per value.
ROW_OVERHEAD_BYTES = 128
# Fraction of rows sampled to detect hot keys. Sampling affects a key's join strategy, never its result.
HOT_KEY_SAMPLE_FRACTION = 0.01

Unnest = Callable[[DataFrame], DataFrame]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size for one lookup, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with size statistics, holding one row of ``width`` numeric values per ``key``."""

    rows: DataFrame
    key: str
    width: int
    n_rows: int
    key_bytes: int

    @property
    def value_bytes(self) -> int:
        """The estimated size of one broadcast row, excluding its key."""
        return ROW_OVERHEAD_BYTES + 8 * self.width

    def fits_broadcast(self) -> bool:
        """Check whether the whole table is within the broadcast limit."""
        return 2 * self.key_bytes + self.n_rows * self.value_bytes <= broadcast_limit(
            self.rows.sparkSession
        )

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast or sort-merge join hint. Otherwise Spark would choose by compressed size."""
        return self.rows.hint("broadcast" if self.fits_broadcast() else "merge")

    def select(self, *values: ColumnOrName, width: int) -> "LookupTable":
        """Return a table with the same keys and the given value columns."""
        return replace(self, rows=self.rows.select(self.key, *values), width=width)


def materialize_with_metrics(
    rows: DataFrame,
    key: str,
    width: int,
    store: Store = materialize,
    **aggregates: Column,
) -> tuple[LookupTable, dict[str, Any]]:
    """Materialize ``rows`` as a lookup table, collecting its size and any extra ``aggregates`` during the write."""
    materialized, metrics = materialize_with_totals(
        rows,
        store,
        n_rows=expr("count(*)"),
        key_bytes=expr(f"nvl(sum(octet_length(string({key}))), 0)"),
        **aggregates,
    )
    return (
        LookupTable(
            materialized, key, width, metrics.pop("n_rows"), metrics.pop("key_bytes")
        ),
        metrics,
    )


def build_lookup_table(rows: DataFrame, key: str, width: int) -> LookupTable:
    """Materialize ``rows`` as a lookup table."""
    return materialize_with_metrics(rows, key, width)[0]


def prune_to_keys(table: LookupTable, rows: DataFrame) -> LookupTable:
    """Filter a large table to the keys in ``rows``, using a broadcast semi join to avoid shuffling the table.

    The table is returned unchanged if it already fits the broadcast limit, or if the keys do not.
    """
    if table.fits_broadcast():
        return table
    keys = build_lookup_table(rows.select(table.key).distinct(), table.key, width=0)
    if not keys.fits_broadcast():
        return table
    return build_lookup_table(
        table.rows.join(broadcast(keys.rows), table.key, "left_semi"),
        table.key,
        table.width,
    )


def upsert(
    table: LookupTable, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the table with ``rows`` upserted, using ``merge`` to combine rows that share a key.

    If the table is large and the incoming keys can be broadcast, only the table's matching rows are shuffled.
    """
    existing = table.rows.select(*rows.columns)
    if table.fits_broadcast():
        return merge(existing.union(rows))
    updates = build_lookup_table(merge(rows), table.key, table.width)
    keys = updates.select(width=0)
    if not keys.fits_broadcast():
        return merge(existing.union(updates.rows))
    matched, unmatched = (
        existing.join(keys.hinted(), table.key, how)
        for how in ("left_semi", "left_anti")
    )
    return merge(matched.unionByName(updates.rows)).unionByName(unmatched)


def select_hot_key_rows(
    table: LookupTable, source: DataFrame, unnest: Unnest
) -> DataFrame:
    """Return the table's rows for the hot keys in ``source``, with null values for keys missing from the table.

    A key is hot if its share of the sampled lookups is at least its row's share of the broadcast limit. The lookup
    shares sum to 1, so the result fits within the limit for any key distribution.
    """
    key = table.key
    key_counts, metrics = materialize_with_totals(
        unnest(source.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)).groupBy(key).count(),
        lookups=expr("nvl(sum(count), 0)"),
    )
    row_bytes = expr(f"2L * octet_length(string({key}))") + table.value_bytes
    limit = float(broadcast_limit(source.sparkSession))
    hot_keys = key_counts.filter(
        col("count") * limit >= row_bytes * float(metrics["lookups"])
    ).select(key)
    return materialize(
        hot_keys.join(
            table.rows.join(broadcast(hot_keys), key, "left_semi"), key, "left"
        )
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def lookup_join(
    source: DataFrame,
    table: LookupTable,
    unnest: Unnest = _identity,
    is_stored: bool = False,
) -> DataFrame:
    """Left join ``unnest(source)`` to the lookup table. Values are null for unmatched keys.

    The input is computed once with either join strategy. The skew join for large tables reads it several times, so it
    is materialized first unless it comes directly from a table (``is_stored``).
    """
    rows = unnest(source)
    if table.fits_broadcast():
        return rows.join(table.hinted(), table.key, "left")
    rows = rows if is_stored else materialize(rows)
    return skew_split_join(rows, table, select_hot_key_rows(table, rows, _identity))


def skew_split_join(
    rows: DataFrame, table: LookupTable, hot_lookup: DataFrame
) -> DataFrame:
    """Left join ``rows`` to the table, using a broadcast join for keys in ``hot_lookup`` and a shuffle for the rest."""
    hot_lookup = broadcast(hot_lookup)
    cold_rows = rows.join(hot_lookup, table.key, "left_anti").join(
        table.rows.hint("merge"), table.key, "left"
    )
    return rows.join(hot_lookup, table.key).unionByName(cold_rows)


def sum_token_weights(
    documents: DataFrame, table: LookupTable, unnest: Unnest = occurrences
) -> DataFrame:
    """Replace ``tokens`` with ``n_tokens`` and ``sums``, the table's ``weights`` summed over all token occurrences.

    Tokens missing from the table have zero weight. Documents without tokens are dropped.
    """
    if "doc_id" not in documents.columns:
        raise ValueError("documents need a unique doc_id to be scored")
    rows = unnest(documents)
    doc_cols = [name for name in rows.columns if name != "token"]
    sums = elementwise("nvl(sum(weights[{i}]), 0D)", table.width).alias("sums")
    if table.fits_broadcast():
        weighted = rows.join(table.hinted(), "token", "left")
        return weighted.groupBy(*doc_cols).agg(expr("count(*) AS n_tokens"), sums)

    # In one pass over the text, pre-aggregate each document to one row for all hot tokens and one per cold token.
    hot_lookup = select_hot_key_rows(table, documents, unnest).withColumn(
        "is_frequent", lit(True)
    )
    partial_sums = (
        rows.join(broadcast(hot_lookup), "token", "left")
        .groupBy(*doc_cols, expr("if(is_frequent, NULL, token) AS rare_token"))
        .agg(expr("count(*) AS tf"), sums)
    )
    # Salt the join key of the already summed rows so that they are evenly distributed and never match a real token.
    salted = partial_sums.select(
        *doc_cols,
        coalesce(
            "rare_token", concat(lit(" "), xxhash64(*doc_cols).cast("string"))
        ).alias("token"),
        "tf",
        expr("if(rare_token IS NULL, sums, NULL) AS summed"),
    )
    return (
        salted.join(table.hinted(), "token", "left")
        .groupBy(*doc_cols)
        .agg(
            F.sum("tf").alias("n_tokens"),
            elementwise(
                "sum(coalesce(summed[{i}], tf * weights[{i}], 0D))", table.width
            ).alias("sums"),
        )
    )
