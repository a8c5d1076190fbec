"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts the lineage, outlives any executor, and lets later steps read only the columns they need.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wordodds.storage.files import OwnedFolder

# A function that writes a DataFrame to storage and reads it back.
Store = Callable[[DataFrame], DataFrame]

_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_scoped_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _application_folder(spark: SparkSession) -> OwnedFolder:
    parent = get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        _application_folders[key] = OwnedFolder(spark, parent, "wordodds")
        _application_folders[key].remove_on_exit()
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scope` or the application exits."""
    parent = _scoped_folder.get() or _application_folder(spark)
    return f"{parent.path}/{prefix}-{uuid4().hex}"


def new_application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is retained until the application exits, even when called inside a `scope`."""
    return f"{_application_folder(spark).path}/{prefix}-{uuid4().hex}"


@contextmanager
def _use_scratch_folder(folder: OwnedFolder) -> Iterator[None]:
    reset_token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(reset_token)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit, so they do not accumulate in a long-running job."""
    folder = OwnedFolder(spark, _application_folder(spark).path, "scope")
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


class IterationScratchSpace:
    """Scratch space for a loop in which each iteration depends only on the previous iteration's tables."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = new_scratch_path(spark, "loop")
        self._previous: OwnedFolder | None = None

    @contextmanager
    def step(self) -> Iterator[None]:
        """Scope one iteration and, on success, delete the previous one's tables. The final iteration's are retained."""
        folder = OwnedFolder(self._spark, self._parent, "step")
        with _use_scratch_folder(folder):
            yield
        if self._previous:
            self._previous.remove()
        self._previous = folder


def write_table(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back with ``reader`` (default: their own session)."""
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to an intermediate table and read it back, avoiding recomputation."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"), reader)


def materialize_with_totals(
    rows: DataFrame, store: Store = materialize, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates in the same pass.

    The aggregates are observed in the write stage, where each task is counted once even if it is retried.
    """
    observation = Observation()
    materialized = store(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get
