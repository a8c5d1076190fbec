"""Tests for incremental updates to a stored model, corpus and predictions."""

from contextlib import contextmanager
from dataclasses import replace

import pytest

from tests import odd_rows, samples
from tests.comparison import assert_matches_sql, assert_rows
from tests.helpers import snapshot_model, create_corpus_df, create_documents_df
from wordodds import ModelStore, tokenize, train
from wordodds.operators.feed import deduplicate_stories
from wordodds.plans.maintenance import (
    StoredCorpus,
    StoredPredictions,
    add_documents,
    add_documents_deduplicated,
    apply_label_corrections,
)
from wordodds.queries import maintenance
from wordodds.sources import models
from wordodds.sources.tables import LABEL_CHANGES_SCHEMA, read_table
from wordodds.storage.batches import RETAINED_VERSIONS, BatchConflictError
from wordodds.storage.local import create_local_dataframe

CURRENT_LABELS = [
    (1, 12, "GCAT"),
    (2, 20, "ECAT, GCAT"),
    (3, 30, "MCAT"),
    (4, None, ""),
    (5, 50, None),
    (6, 60, "CCAT"),
    (7, None, "other"),
]
STATEMENTS = {
    maintenance.update_model_with_new_documents: maintenance.UPDATED_MODEL_SQL,
    maintenance.rescore_after_model_update: maintenance.REFRESHED_PREDICTIONS_SQL,
    maintenance.merge_label_changes: maintenance.CURRENT_LABELS_SQL,
    maintenance.correct_model_for_label_changes: maintenance.CORRECTED_COUNTS_SQL,
}


@contextmanager
def stopping_before_a_model_is_committed():
    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(models, "_store_statistics", raise_interrupted)
        yield


def test_incremental_training_matches_full_training_despite_failures_and_replays(
    spark, tmp_path, news_model
):
    store = ModelStore(spark, str(tmp_path))
    first = create_corpus_df(spark, samples.TRAINING[3:])
    second = create_corpus_df(spark, samples.TRAINING[:3])
    assert add_documents(store, "first", first)
    snapshot_before = snapshot_model(store.load())

    with stopping_before_a_model_is_committed():
        add_documents(store, "second", second)
    assert snapshot_model(store.load()) == snapshot_before

    assert add_documents(store, "second", second)
    assert not add_documents(ModelStore(spark, str(tmp_path)), "first", first)
    assert snapshot_model(store.load()) == snapshot_model(news_model)


def test_documents_are_deduplicated_across_batches(spark, tmp_path, news_model):
    store = ModelStore(spark, str(tmp_path))
    add_documents_deduplicated(
        store, "first", create_corpus_df(spark, samples.TRAINING[:5])
    )
    add_documents_deduplicated(
        store, "second", create_corpus_df(spark, samples.TRAINING[2:])
    )
    assert snapshot_model(store.load()) == snapshot_model(news_model)


def test_documents_from_uncommitted_batch_are_counted_when_resent_in_larger_batch(
    spark, tmp_path, news_model
):
    store = ModelStore(spark, str(tmp_path))
    with stopping_before_a_model_is_committed():
        add_documents_deduplicated(
            store, "stopped", create_corpus_df(spark, samples.TRAINING[:4])
        )
    add_documents_deduplicated(
        store, "grown", create_corpus_df(spark, samples.TRAINING)
    )
    assert snapshot_model(store.load()) == snapshot_model(news_model)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_incremental_loads_match_full_load(spark, tmp_path, job):
    """The first load has a partial test corpus and a label change ahead of its story; the last only adds a duplicate."""
    output = str(tmp_path / "output")
    early_changes = [odd_rows.LABEL_CHANGES[0], odd_rows.LABEL_CHANGES[7]]
    first_load = {
        "feed_docs": odd_rows.FEED_DOCS[:3],
        "label_changes": early_changes,
        "test_lines": odd_rows.TEST_LINES[:2],
    }
    job(spark, odd_rows.write_tables(tmp_path, **first_load), output)
    for feed in (odd_rows.FEED_DOCS, odd_rows.FEED_DOCS + odd_rows.FEED_DOCS[:1]):
        tables = odd_rows.write_tables(tmp_path, feed_docs=feed)
        assert_matches_sql(job(spark, tables, output), STATEMENTS[job], tables)


def test_table_change_is_applied_when_file_size_is_unchanged(spark, tmp_path):
    file_sizes = set()
    for change_id, labels in ((1, "ECAT"), (2, "GCAT")):
        tables = odd_rows.write_tables(
            tmp_path,
            label_changes=[(change_id, 1, odd_rows.hours_after_start(0), labels)],
        )
        file_sizes.add((tmp_path / "label_changes.parquet").stat().st_size)
        merged = maintenance.merge_label_changes(
            spark, tables, str(tmp_path / "output")
        )
        assert_rows(merged.filter("doc_id = 1"), [(1, change_id, labels, True)])
    assert len(file_sizes) == 1


def test_different_training_corpus_raises_batch_conflict(spark, tmp_path, odd_tables):
    add_documents(
        ModelStore(spark, f"{tmp_path}/model"),
        maintenance.FIRST_BATCH,
        create_corpus_df(spark, samples.TEST),
    )
    with pytest.raises(BatchConflictError, match="training corpus"):
        maintenance.update_model_with_new_documents(spark, odd_tables, str(tmp_path))


def test_label_changes_survive_early_arrival_and_interrupted_correction(
    spark, tmp_path
):
    def create_changes_df(*rows):
        timestamped = [
            (change_id, doc_id, odd_rows.hours_after_start(change_id), labels)
            for change_id, doc_id, labels in rows
        ]
        return create_local_dataframe(spark, timestamped, LABEL_CHANGES_SCHEMA)

    store = ModelStore(spark, f"{tmp_path}/model")
    corpus = StoredCorpus(spark, f"{tmp_path}/corpus")
    corpus.merge_changes("early", create_changes_df((1, 1, "GCAT")))
    add_documents(
        store, "feed", corpus.add("feed", create_corpus_df(spark, samples.TRAINING[:2]))
    )
    assert_rows(
        corpus.labels().select("doc_id", "classes_changed"), [(1, True), (2, False)]
    )
    assert corpus.unknown_changes().isEmpty()

    with stopping_before_a_model_is_committed():
        apply_label_corrections(
            store, corpus, "stopped", create_changes_df((2, 2, "MCAT"))
        )
    assert apply_label_corrections(store, corpus, "next", create_changes_df())
    expected = train(
        create_documents_df(
            spark,
            [(1, "GCAT", samples.TRAINING[0][2]), (2, "MCAT", samples.TRAINING[1][2])],
        )
    )
    assert snapshot_model(store.load()) == snapshot_model(expected)

    for i in range(RETAINED_VERSIONS):
        store.put(f"newer {i}", expected)
    assert not apply_label_corrections(store, corpus, "next", create_changes_df())


def test_updates_preserve_tuned_smoothing(spark, tmp_path, news_model):
    store = ModelStore(spark, str(tmp_path))
    store.put(
        "tuned",
        train(create_documents_df(spark, samples.TRAINING[:3])).with_smoothing(100),
    )
    add_documents(store, "more", create_corpus_df(spark, samples.TRAINING[3:]))
    assert snapshot_model(store.load()) == snapshot_model(
        news_model.with_smoothing(100)
    )


def test_update_rejects_mismatched_classes_or_partial_vocabulary(
    spark, tmp_path, news_model
):
    corpus = create_corpus_df(spark, samples.TRAINING)
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    store.put(
        "from text",
        replace(news_model, statistics=replace(news_model.statistics, vocab_size=100)),
    )
    with pytest.raises(ValueError, match="whole vocabulary"):
        add_documents(store, "more", corpus)
    with pytest.raises(ValueError, match="classes"):
        add_documents(
            ModelStore(spark, str(tmp_path), ["a", "b", "c", "d"]), "more", corpus
        )


def test_out_of_order_corrections_match_retraining_on_current_labels(
    spark, tmp_path, odd_tables
):
    store = ModelStore(spark, f"{tmp_path}/model")
    corpus = StoredCorpus(spark, f"{tmp_path}/corpus")
    stories = deduplicate_stories(read_table(spark, odd_tables, "feed_docs"))
    add_documents(store, "feed", corpus.add("feed", stories))
    assert corpus.add("feed delivered again", stories).isEmpty()

    newest_first = sorted(
        odd_rows.LABEL_CHANGES, key=lambda change: change[2], reverse=True
    )
    for batch_id, changes in {
        "new": newest_first[:4],
        "old": newest_first[4:],
        "again": newest_first,
    }.items():
        apply_label_corrections(
            store,
            corpus,
            batch_id,
            create_local_dataframe(spark, changes, LABEL_CHANGES_SCHEMA),
        )

    assert_rows(corpus.labels().select("doc_id", "change_id", "labels"), CURRENT_LABELS)
    assert_rows(corpus.unknown_changes(), odd_rows.LABEL_CHANGES[-1:])
    assert_rows(
        corpus.labels().filter("classes_changed").select("doc_id"),
        [(1,), (3,), (5,), (6,)],
    )
    corrected_model = store.load()
    assert snapshot_model(corrected_model) == snapshot_model(
        train(tokenize(corpus.documents()))
    )
    stored_counts = spark.read.parquet(*corrected_model.table.rows.inputFiles())
    assert stored_counts.filter("token = 'profit'").first().counts == {"GCAT": 1}


def test_refresh_upserts_predictions_by_doc_id(spark, tmp_path, news_model):
    store = ModelStore(spark, f"{tmp_path}/model")
    store.put("old", news_model)
    store.put(
        "new",
        train(create_documents_df(spark, [(1, "GCAT", "stocks up US TOMCAT zzz")])),
    )
    old = StoredPredictions(spark, f"{tmp_path}/old")
    current = StoredPredictions(spark, f"{tmp_path}/current")
    for table in (old, current):
        table.refresh(create_corpus_df(spark, samples.TEST[:3]), store, as_of="old")
    assert [
        current.refresh(create_corpus_df(spark, samples.TEST[1:4]), store)
        for _ in range(2)
    ] == [True, False]
    expected = [
        (101, "CCAT", "CCAT", False),
        (102, "MCAT", "GCAT", True),
        (103, "GCAT", "GCAT", False),
        (104, None, "GCAT", False),
    ]
    assert_rows(current.compared_with(old).drop("score"), expected)
