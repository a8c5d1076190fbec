"""Operators for live feed stories and editorial label changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, zip_with

from wordodds.functions.labels import multi_hot_encode
from wordodds.operators.counting import count_tokens
from wordodds.operators.documents import tokenize
from wordodds.operators.lookup import lookup_join, build_lookup_table


def as_corpus(stories: DataFrame) -> DataFrame:
    """Rename the feed's ``label_text`` column to ``labels`` to match the corpus schema."""
    return stories.withColumnRenamed("label_text", "labels")


def deduplicate_stories(stories: DataFrame) -> DataFrame:
    """Convert the feed to a corpus deduplicated by ``doc_id``. Each task drops its duplicates before the shuffle."""
    return as_corpus(stories).dropDuplicates(["doc_id"])


def apply_label_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest label change to each document, preserving other columns.

    ``current`` has ``doc_id``, ``labels``, and the ``changed_at`` and ``change_id`` of the last applied change (null if
    there is none). Changes are ordered by timestamp and then by id, so out-of-order and duplicate changes do not affect
    the result.
    """
    latest_changes = changes.groupBy("doc_id").agg(
        expr("max(struct(changed_at, change_id, label_text AS labels)) AS change")
    )
    return (
        current.join(latest_changes, "doc_id", "left")
        .withColumn(
            "change", expr("greatest(struct(changed_at, change_id, labels), change)")
        )
        .withColumns(
            {
                name: col("change")[name]
                for name in ("changed_at", "change_id", "labels")
            }
        )
        .drop("change")
    )


def find_unmatched_changes(changes: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the changes whose ``doc_id`` is not in ``documents``. Changes may be arbitrarily skewed on ``doc_id``."""
    unmatched_ids = (
        changes.select("doc_id").distinct().join(documents, "doc_id", "left_anti")
    )
    unmatched_lookup = build_lookup_table(
        unmatched_ids.withColumn("is_unknown", lit(True)), "doc_id", width=1
    )
    return (
        lookup_join(changes, unmatched_lookup)
        .filter("is_unknown")
        .select(*changes.columns)
    )


def classes_differ(labels: str, other_labels: str, classes: Sequence[str]) -> Column:
    """Check whether two label columns contain different sets of classes."""
    return multi_hot_encode(labels, classes) != multi_hot_encode(other_labels, classes)


def compute_count_deltas(relabelled: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Build a count table of the deltas from relabelling each ``body`` from ``previous_labels`` to ``labels``.

    Deltas are negative for classes removed from a document. Totals are 0, since no documents are added or deleted.
    """
    current = multi_hot_encode("labels", classes)
    previous = multi_hot_encode("previous_labels", classes)
    deltas = zip_with(current, previous, lambda new, old: new - old)
    return count_tokens(tokenize(relabelled), deltas, len(classes)).withColumn(
        "total", expr("0L")
    )
