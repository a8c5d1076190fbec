"""Incremental updates to a stored model, corpus and predictions.

Every update is a named, idempotent batch: replaying it is a no-op, and reusing its name with different rows is
rejected. An interrupted batch leaves the previous version readable and need not be retried before the next batch:
each step derives its pending work from the committed state, so the result never depends on the batching.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wordodds.classes import NEWS_CLASSES
from wordodds.operators.documents import tokenize
from wordodds.operators.feed import (
    apply_label_changes,
    find_unmatched_changes,
    classes_differ,
    compute_count_deltas,
)
from wordodds.operators.model import Model, count_by_class, model_from_counts
from wordodds.operators.scoring import classify
from wordodds.sources.models import ModelStore
from wordodds.sources.tables import LABEL_CHANGES_SCHEMA
from wordodds.storage.batches import AppendTable, VersionedTable, content_digest

BODIES_SCHEMA = "doc_id bigint, labels string, body string"
LABELS_SCHEMA = "doc_id bigint, sent_labels string, changed_at timestamp_ntz, change_id bigint, labels string"
PREDICTIONS_SCHEMA = "doc_id bigint, prediction string, score double"

# Metadata that a model store commits with its counts: the document IDs and label changes already applied.
_COUNTED_IDS = "document_ids"
_COUNTED_CHANGES = "label_changes"


def add_documents(store: ModelStore, batch_id: str, corpus: DataFrame) -> bool:
    """Add labelled documents to a stored model, creating it if needed. Earlier documents are not reread."""
    digest = content_digest(corpus.select("labels", "body"))
    return store.add_counts(
        batch_id, count_by_class(tokenize(corpus), store.classes), digest
    )


def add_documents_deduplicated(
    store: ModelStore, batch_id: str, corpus: DataFrame
) -> bool:
    """Like `add_documents`, but for at-least-once sources: skip any ``doc_id`` counted in an earlier batch."""
    digest = content_digest(corpus.select("doc_id", "labels", "body"))
    new_docs = corpus.join(
        store.notes(_COUNTED_IDS, corpus.select("doc_id").schema.toDDL()),
        "doc_id",
        "left_anti",
    )
    counts = count_by_class(tokenize(new_docs), store.classes)
    return store.add_counts(
        batch_id, counts, digest, notes={_COUNTED_IDS: new_docs.select("doc_id")}
    )


class StoredCorpus:
    """A persisted corpus that supports label updates.

    Bodies are written once. Changes are merged into a narrow table with one row per ``doc_id``, so relabelling never
    rewrites any text. Changes to unknown documents are buffered and merged when those documents arrive.
    """

    def __init__(
        self, spark: SparkSession, path: str, classes: Sequence[str] = NEWS_CLASSES
    ):
        self.classes = classes
        self._bodies = AppendTable(spark, f"{path}/bodies", BODIES_SCHEMA)
        self._labels = VersionedTable(spark, f"{path}/labels", LABELS_SCHEMA)
        self._set_aside = AppendTable(
            spark, f"{path}/unknown_changes", LABEL_CHANGES_SCHEMA
        )

    def as_sent(self) -> DataFrame:
        """Return the corpus with its original labels."""
        return self._bodies.read()

    def sent_labels(self) -> DataFrame:
        """Return the initial rows of `labels`, with no changes applied."""
        null_change_columns = (
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS change_id",
        )
        return self.as_sent().selectExpr(
            "doc_id", "labels AS sent_labels", *null_change_columns, "labels"
        )

    def _with_new_documents(self, labels: DataFrame) -> DataFrame:
        new_labels = self.sent_labels().join(labels, "doc_id", "left_anti")
        return labels.unionByName(
            apply_label_changes(new_labels, self._set_aside.read())
        )

    def add(self, batch_id: str, corpus: DataFrame) -> DataFrame:
        """Append documents with new IDs and return them as ingested. ``corpus`` must have one row per ``doc_id``."""
        corpus = corpus.select("doc_id", "labels", "body")
        self._bodies.append(
            batch_id,
            corpus.join(self.as_sent(), "doc_id", "left_anti"),
            content_digest(corpus),
        )
        self._labels.update(f"documents of {batch_id}", self._with_new_documents)
        return self._bodies.read_batch(batch_id)

    def merge_changes(self, batch_id: str, changes: DataFrame) -> bool:
        """Merge label changes into the table, buffering those with no matching document."""
        digest = content_digest(changes)

        def merge(labels: DataFrame) -> DataFrame:
            self._set_aside.append(
                batch_id, find_unmatched_changes(changes, self.as_sent()), digest
            )
            return apply_label_changes(self._with_new_documents(labels), changes)

        return self._labels.update(f"changes of {batch_id}", merge, digest)

    def labels(self) -> DataFrame:
        """Return each document's ``labels``, latest ``change_id`` and whether its ``classes_changed`` since ingest."""
        return self._labels.read().withColumn(
            "classes_changed", classes_differ("labels", "sent_labels", self.classes)
        )

    def with_bodies(self, df: DataFrame) -> DataFrame:
        """Add the ``body`` column by joining on ``doc_id``."""
        return df.join(self.as_sent().drop("labels"), "doc_id")

    def documents(self) -> DataFrame:
        """Return the corpus with its current labels."""
        return self.with_bodies(self.labels().select("doc_id", "labels"))

    def unknown_changes(self) -> DataFrame:
        """Return the deduplicated changes whose documents have not arrived yet."""
        return find_unmatched_changes(self._set_aside.read().distinct(), self.as_sent())


def _get_applied_labels(store: ModelStore, corpus: StoredCorpus) -> DataFrame:
    """Return the labels reflected in the model's counts: the original labels with any applied changes."""
    return apply_label_changes(
        corpus.sent_labels(), store.notes(_COUNTED_CHANGES, LABEL_CHANGES_SCHEMA)
    )


def apply_label_corrections(
    store: ModelStore, corpus: StoredCorpus, batch_id: str, changes: DataFrame
) -> bool:
    """Merge label changes into a corpus and update the model's counts to match.

    The documents must already have been added to the model with their original labels. Only documents whose classes
    differ from those reflected in the model are tokenized.
    """
    corpus.merge_changes(batch_id, changes)
    applied = _get_applied_labels(store, corpus).selectExpr(
        "doc_id", "labels AS previous_labels"
    )
    changed = (
        corpus.labels()
        .join(applied, "doc_id")
        .filter(classes_differ("labels", "previous_labels", store.classes))
    )
    change_records = changed.selectExpr(
        "change_id", "doc_id", "changed_at", "labels AS label_text"
    )
    count_deltas = compute_count_deltas(corpus.with_bodies(changed), store.classes)
    return store.add_counts(
        f"corrections of {batch_id}",
        count_deltas,
        notes={_COUNTED_CHANGES: change_records},
    )


def get_uncorrected_model(store: ModelStore, corpus: StoredCorpus) -> Model:
    """Return the stored model with all corrections reverted, as if trained on the original labels."""
    undo = _get_applied_labels(store, corpus).selectExpr(
        "doc_id", "labels AS previous_labels", "sent_labels AS labels"
    )
    changed = corpus.with_bodies(
        undo.filter(classes_differ("labels", "previous_labels", store.classes))
    )
    return model_from_counts(
        store.load().counts_plus(compute_count_deltas(changed, store.classes)),
        store.classes,
    )


class StoredPredictions:
    """A table with the latest ``prediction`` and ``score`` of every document."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, PREDICTIONS_SCHEMA)

    def read(self) -> DataFrame:
        """Read the current predictions, one row per ``doc_id``."""
        return self._table.read()

    def refresh(
        self, corpus: DataFrame, store: ModelStore, as_of: str | None = None
    ) -> bool:
        """Classify a corpus with the given model version and upsert by ``doc_id``. Other rows are left unchanged.

        Do nothing and return False if the last refresh used the same model version and corpus.
        """
        bodies = corpus.select("doc_id", "body")

        def upsert(target: DataFrame) -> DataFrame:
            return target.join(bodies, "doc_id", "left_anti").unionByName(
                classify(tokenize(bodies), store.load(as_of))
            )

        return self._table.bring_to(
            f"{content_digest(bodies)} by {store.version_id(as_of)}", upsert
        )

    def compared_with(self, baseline: "StoredPredictions") -> DataFrame:
        """Return the current predictions with the ``old_prediction`` from ``baseline`` and a ``changed`` flag."""
        old_predictions = baseline.read().selectExpr(
            "doc_id", "prediction AS old_prediction"
        )
        joined = old_predictions.join(self.read(), "doc_id", "right")
        return joined.withColumn(
            "changed", expr("nvl(old_prediction <> prediction, false)")
        )
