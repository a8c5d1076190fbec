"""Tests for streaming jobs: deduplication, late-arriving data and crash recovery."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_rows, samples
from tests.comparison import assert_rows
from tests.helpers import (
    snapshot_model,
    corpus_text,
    create_documents_df,
    executed_plans,
    physical_plan,
    settings,
    write_files,
)
from wordodds import ModelStore, classify, load_model
from wordodds.sources.tables import read_table
from wordodds.storage import batches
from wordodds.streaming.label_check import DelayedLabelCheck
from wordodds.streaming.monitoring import DailyClassReport, FeedClassifier, UnseenTokens
from wordodds.streaming.runner import (
    deduplicate_against_seen,
    read_line_stream,
    read_feed,
    read_label_changes,
)
from wordodds.streaming.training import ContinuousTraining

# The newest documents arrive first, and duplicates span both batches.
FEED_BATCHES = odd_rows.FEED_DOCS[6:], odd_rows.FEED_DOCS[:6]


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def crash_after_next_batch(job, start_query) -> None:
    """Fail the job after a micro-batch writes its tables but before Spark commits it, forcing a replay on restart."""
    original_handle = job.handle

    def handle_and_crash(batch, batch_df):
        original_handle(batch, batch_df)
        raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(job, "handle", handle_and_crash)
        start_query().awaitTermination()


@pytest.fixture
def run_on_feed(spark, tmp_path):
    def run(job):
        def start_query():
            return job.start(
                read_feed(spark, str(tmp_path / "feed"), files_per_batch=1)
            )

        (tmp_path / "feed").mkdir()
        odd_rows.write_table(
            "feed_docs", FEED_BATCHES[0], tmp_path / "feed/first.parquet"
        )
        crash_after_next_batch(job, start_query)
        odd_rows.write_table(
            "feed_docs", FEED_BATCHES[1], tmp_path / "feed/second.parquet"
        )
        start_query().awaitTermination()
        return job.read()

    return run


def test_each_document_is_classified_exactly_once(
    spark, tmp_path, news_model, run_on_feed
):
    predictions = run_on_feed(FeedClassifier(news_model, str(tmp_path / "out")))
    unique_docs = {
        (doc_id, wire, body) for doc_id, wire, *_, body in odd_rows.FEED_DOCS
    }
    assert_rows(
        predictions, classify(create_documents_df(spark, unique_docs), news_model)
    )


def test_late_documents_update_report_for_their_event_date(
    tmp_path, news_model, run_on_feed
):
    job = DailyClassReport(news_model, str(tmp_path / "out"))
    expected = [
        (date(2025, 3, 7), "CCAT", 1, 0, 1, 1, 1.0),
        (date(2025, 3, 8), "ECAT", 1, 1, 1, 1, 1.0),
        (date(2025, 3, 9), "ECAT", 1, 1, 1, 1, 1.0),
        (date(2025, 3, 11), "CCAT", 1, 0, 0, 0, None),
        (date(2025, 3, 13), "ECAT", 1, 0, 1, 0, 0.0),
    ]
    assert_rows(run_on_feed(job), expected)
    assert_rows(job.undated.read(), [odd_rows.FEED_DOCS[3]])


@pytest.mark.usefixtures("without_whole_broadcasts")
def test_unseen_tokens_are_merged_across_batches(tmp_path, news_model, run_on_feed):
    assert_rows(
        run_on_feed(UnseenTokens(news_model, str(tmp_path / "out"))),
        [
            ("fresh", 4, 3, date(2025, 3, 8), date(2025, 3, 10)),
            ("novel", 1, 1, date(2025, 3, 9), date(2025, 3, 9)),
        ],
    )


@pytest.mark.parametrize(
    "order",
    [("feed_docs", "label_changes"), ("label_changes", "feed_docs")],
    ids=" then ".join,
)
def test_label_checks_do_not_depend_on_stream_arrival_order(
    spark, tmp_path, news_model, order
):
    job = DelayedLabelCheck(news_model, str(tmp_path / "out"))

    def start_query():
        feed = read_feed(spark, f"{tmp_path}/feed_docs")
        return job.start(feed, read_label_changes(spark, f"{tmp_path}/label_changes"))

    def write_input(table):
        odd_rows.write_table(
            table, odd_rows.TABLES[table], tmp_path / table / "rows.parquet"
        )

    for table in order:
        (tmp_path / table).mkdir()
    write_input(order[0])
    start_query().awaitTermination()
    write_input(order[1])
    crash_after_next_batch(job, start_query)
    start_query().awaitTermination()
    expected = [
        (10, 1, "CCAT", False, 0),
        (11, 1, "CCAT", True, 172800),
        (12, 1, "CCAT", False, 172800),
    ]
    assert_rows(job.read(), [*expected, (21, 2, "ECAT", False, 3599)])


def test_complete_model_stays_readable_during_streaming_training(
    spark, tmp_path, news_model
):
    job = ContinuousTraining(ModelStore(spark, str(tmp_path / "model")))
    folder = write_files(
        tmp_path / "in", {"a b.txt": corpus_text(samples.TRAINING[6:]) + "no tab\n"}
    )
    crash_after_next_batch(job, lambda: job.start(read_line_stream(spark, folder)))
    assert job.store.load().statistics.n_docs == 1
    assert job.read().isEmpty()

    query = job.start(read_line_stream(spark, folder), interval="100 milliseconds")
    try:
        write_files(tmp_path, {"b.txt": corpus_text(samples.TRAINING[:6])})
        (tmp_path / "b.txt").rename(tmp_path / "in/b.txt")
        query.processAllAvailable()
    finally:
        query.stop()
    assert snapshot_model(job.store.load()) == snapshot_model(news_model)
    assert_rows(job.malformed.read(), [("a b.txt", "no tab")])


@pytest.mark.usefixtures("without_whole_broadcasts")
def test_deduplication_shuffles_bodies_once(spark, odd_tables):
    seen_ids = spark.range(9).toDF("doc_id")
    plan = physical_plan(
        deduplicate_against_seen(
            read_table(spark, odd_tables, "feed_docs"), ["doc_id"], seen_ids
        )
    )
    assert plan.count("Exchange") == 2 and "partial_first(body" in plan


def test_small_batch_does_not_read_or_rewrite_history(
    spark, tmp_path, news_model, monkeypatch
):
    docs = [
        (day, None, None, odd_rows.hours_after_start(24 * day), None, f"fresh new{day}")
        for day in range(5)
    ]
    (tmp_path / "feed").mkdir()
    for day, doc in enumerate(docs):
        odd_rows.write_table("feed_docs", [doc], tmp_path / f"feed/{day}.parquet")
    job = UnseenTokens(news_model, str(tmp_path / "out"), max_deltas=2)
    job.start(
        read_feed(spark, str(tmp_path / "feed"), files_per_batch=1)
    ).awaitTermination()
    batch_folders = batches.BatchLog(spark, str(tmp_path / "out/tokens")).folders()
    assert [
        spark.read.parquet(f"{folder}/rows").count() for folder in batch_folders
    ] == [2, 2, 2, 5, 2]
    assert not (tmp_path / "out/checkpoint/state").exists()

    scanned, read_folders = [], batches.read_folders
    monkeypatch.setattr(
        batches,
        "read_folders",
        lambda *args: scanned.extend(args[-1]) or read_folders(*args),
    )
    odd_rows.write_table("feed_docs", docs[:1], tmp_path / "feed/late copy.parquet")
    job.start(read_feed(spark, str(tmp_path / "feed"))).awaitTermination()
    assert sum("day=" in folder for folder in scanned) == 1 and not any(
        "/tokens/" in folder for folder in scanned
    )
    assert_rows(
        job.read().select("token", "n"),
        [("fresh", 5), *((f"new{day}", 1) for day in range(5))],
    )


def test_streaming_training_reads_model_only_to_compact_deltas(
    spark, tmp_path, news_model
):
    folder = write_files(
        tmp_path / "in",
        {f"{row[0]}.txt": corpus_text([row]) for row in samples.TRAINING},
    )
    job = ContinuousTraining(ModelStore(spark, str(tmp_path / "model")), max_deltas=3)
    with executed_plans(spark) as plans:
        job.start(read_line_stream(spark, folder, files_per_batch=1)).awaitTermination()
    assert sum("FileScan parquet [token" in plan for plan in plans) == 1
    assert (
        snapshot_model(job.store.load())
        == snapshot_model(load_model(spark, job.store.path))
        == snapshot_model(news_model)
    )
