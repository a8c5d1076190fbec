"""Tests for scratch storage and batch-updated tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.comparison import assert_rows
from wordodds.storage import scratch
from wordodds.storage.batches import (
    AppendTable,
    BatchConflictError,
    BatchLog,
    DailyTable,
    ExpiredVersionError,
    VersionedTable,
    content_digest,
)
from wordodds.storage.local import create_local_dataframe


def uri_to_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def mock_cluster_session(
    checkpoint_dir: str | None, master: str = "yarn"
) -> SimpleNamespace:
    """Return a mock SparkSession with a cluster master."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_cluster_scratch_root_requires_shared_checkpoint_dir():
    assert (
        scratch.get_scratch_root(mock_cluster_session("hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_scratch_root(mock_cluster_session(None, master))


def test_scope_removes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        scoped_file = uri_to_path(scratch.materialize(spark.range(3)).inputFiles()[0])
        assert scoped_file.exists() and scoped_file.is_relative_to(
            uri_to_path(scratch.get_scratch_root(spark))
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_batch_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    names = ["a/b@c *", "c *", "a/b@c *"]
    assert [
        table.append(name, spark.range(n, n + 1)) for n, name in enumerate(names)
    ] == [True, True, False]
    reopened = AppendTable(spark, str(tmp_path), "id bigint")
    assert_rows(reopened.read(), [(0,), (1,)])
    assert_rows(reopened.read_batch("c *"), [(1,)])


def test_failed_update_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.update("first", lambda df: df.union(spark.range(2)))
    with pytest.raises(Exception, match="stopped"):
        table.update(
            "second",
            lambda df: df.selectExpr("if(id = 1, raise_error('stopped'), id) AS id"),
        )
    assert_rows(table.read(), [(0,), (1,)])
    assert table.update("second", lambda df: df.selectExpr("id + 10 AS id"))
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(table.read(as_of="first"), [(0,), (1,)])


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    BatchLog(spark, str(tmp_path), keep=2).apply("earlier writer", lambda folder: None)
    log = BatchLog(spark, str(tmp_path), keep=2)
    for batch in "abc":
        log.apply(batch, lambda folder: None)
    assert [Path(folder).exists() for folder in log.folders()] == [
        True,
        False,
        True,
        True,
    ]
    assert not log.apply("a", lambda folder: None)
    with pytest.raises(ExpiredVersionError, match="'a'"):
        log.version("a")


def test_deltas_are_retained_until_dependent_versions_expire(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), keep=2)
    for batch_id in range(9):
        log.apply(str(batch_id), lambda folder: None, as_delta=batch_id % 4 > 0)
    assert [Path(folder).exists() for folder in log.folders()] == [False] * 4 + [
        True
    ] * 5
    assert (log.version("7"), log.version()) == (log.folders()[4:8], log.folders()[8:])


def test_reused_batch_name_with_different_content_is_rejected(spark, tmp_path):
    def compute_digest(*rows):
        return content_digest(create_local_dataframe(spark, rows, "a string, b string"))

    first, second = ("x", None), (None, "x")
    log = BatchLog(spark, str(tmp_path))
    assert log.apply("batch", lambda folder: None, compute_digest(first, second))
    assert not log.apply("batch", lambda folder: None, compute_digest(second, first))
    with pytest.raises(BatchConflictError):
        log.apply("batch", lambda folder: None, compute_digest(first, first))


def test_read_days_scans_only_requested_partitions_of_committed_batches(
    spark, tmp_path
):
    table = DailyTable(spark, str(tmp_path), "id bigint")
    df = spark.range(6, numPartitions=1).selectExpr("id", "int(id % 3) - 1 AS day")
    with pytest.raises(Exception, match="stopped"):
        table.append("first", df.filter("id < 5 OR isnull(raise_error('stopped'))"))
    for batch in ("first", "second", "second"):
        assert table.append(batch, df).count() == 6
    actual = table.read_days([-1, 7], without="second")
    assert_rows(actual, [(0,), (3,)])
    assert len(actual.inputFiles()) == 1


def test_iteration_scratch_space_retains_only_last_step(spark):
    scratch_space = scratch.IterationScratchSpace(spark)
    step_files = []
    for _ in range(3):
        with scratch_space.step():
            step_files.append(
                uri_to_path(scratch.materialize(spark.range(1)).inputFiles()[0])
            )
    assert [file.exists() for file in step_files] == [False, False, True]


def test_concurrent_writer_is_detected(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    concurrent_log = BatchLog(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another writer"):
        log.apply(
            "slow", lambda folder: concurrent_log.apply("fast", lambda folder: None)
        )
    assert log.folders() == concurrent_log.version("fast")
    assert not log.is_applied("slow")
