"""Parquet tables updated idempotently in named batches.

Each batch writes to a new folder and then commits by creating a numbered marker file. Readers see only committed
folders, so partial writes are invisible, and a batch whose name is already committed is skipped. Applying a batch never
lists earlier batches. A table supports one writer at a time.
"""

import hashlib
import json
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from wordodds.storage import files
from wordodds.storage.local import create_local_dataframe

# Number of versions a writer retains, so that in-flight reads of an older version can finish.
RETAINED_VERSIONS = 5
# Number of deltas a stream writes before compacting them into a full snapshot.
MAX_STREAM_DELTAS = 31


class BatchConflictError(ValueError):
    """Raised when a committed batch name is reused with different rows."""


class ExpiredVersionError(FileNotFoundError):
    """Raised when a committed version has been deleted by the retention policy."""


def content_digest(rows: DataFrame) -> str:
    """Return a content hash of ``rows`` that is independent of row order and storage layout."""
    hash_inputs = [
        expr for name in rows.columns for expr in (rows[name].isNull(), rows[name])
    ]
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(38, 0)"))
        for seed in range(2)
    )
    return hashlib.sha256(
        repr(tuple(rows.agg(F.count("*"), *hash_sums).first())).encode()
    ).hexdigest()[:32]


@dataclass(frozen=True)
class CommitMarker:
    """Metadata for a committed batch. Its table version spans the folders of commits ``base`` through ``number``."""

    number: int
    batch: str
    folder: str
    base: int
    content: str | None


class BatchLog:
    """Commit log that tracks a table's batches and their data folders.

    If ``keep`` is set, folders written by this instance are deleted once none of the last ``keep`` versions needs them.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self._spark = spark
        self._path = path
        self._keep = keep
        self._written: deque[tuple[CommitMarker, files.OwnedFolder]] = deque()

    def _marker_path(self, commit_id: int) -> str:
        return f"{self._path}/batches/{commit_id:012d}.json"

    def _name_path(self, batch: str) -> str:
        """Return the batch's index folder, which holds an empty file for each commit ID it has attempted."""
        return f"{self._path}/names/{hashlib.sha256(batch.encode()).hexdigest()}"

    def _is_free(self, commit_id: int) -> bool:
        return not files.exists(self._spark, self._marker_path(commit_id))

    def _count(self) -> int:
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=self._is_free)

    def _marker(self, commit_id: int) -> CommitMarker:
        return CommitMarker(
            **json.loads(files.read_text(self._spark, self._marker_path(commit_id)))
        )

    def _folders(self, commit_ids: Iterable[int]) -> list[str]:
        return [
            f"{self._path}/{self._marker(commit_id).folder}" for commit_id in commit_ids
        ]

    def folders(self) -> list[str]:
        """Return the folders of all committed batches, oldest first."""
        return self._folders(range(self._count()))

    def find(self, batch: str | None = None) -> CommitMarker | None:
        """Return the commit marker for ``batch`` (default: latest), or None if there is no such commit."""
        if batch is None:
            return self._marker(count - 1) if (count := self._count()) else None
        attempted_ids = map(
            int, files.GlobMatches(self._spark, f"{self._name_path(batch)}/[0-9]*")
        )
        markers = (
            self._marker(commit_id)
            for commit_id in attempted_ids
            if not self._is_free(commit_id)
        )
        return next((marker for marker in markers if marker.batch == batch), None)

    def version(self, batch: str | None = None) -> list[str]:
        """Return the table's folders as of ``batch`` (default: latest): a full snapshot followed by any deltas."""
        marker = self.find(batch)
        if marker is None:
            if batch is None:
                return []
            raise FileNotFoundError(f"{self._path} has no finished batch {batch!r}")
        folders = self._folders(range(marker.base, marker.number + 1))
        if not all(files.exists(self._spark, folder) for folder in folders):
            raise ExpiredVersionError(
                f"the version that batch {marker.batch!r} wrote to {self._path} has expired"
            )
        return folders

    def is_applied(self, batch: str, content: str | None = None) -> bool:
        """Return whether the batch is committed. Raise `BatchConflictError` if its `content_digest` differs."""
        marker = self.find(batch)
        if marker and content and marker.content not in (None, content):
            raise BatchConflictError(
                f"batch {batch!r} was applied to {self._path} with other rows"
            )
        return marker is not None

    def apply(
        self,
        batch: str,
        write_fn: Callable[[str], object],
        content: str | None = None,
        as_delta: bool = False,
    ) -> bool:
        """Call ``write_fn`` on a new folder and commit it as ``batch``. Return False if already committed."""
        if self.is_applied(batch, content):
            return False
        latest = self.find()
        commit_id = latest.number + 1 if latest else 0
        folder = files.OwnedFolder(self._spark, self._path, "data")
        write_fn(folder.path)
        marker = CommitMarker(
            commit_id,
            batch,
            folder.name,
            latest.base if as_delta and latest else commit_id,
            content,
        )
        files.touch(self._spark, f"{self._name_path(batch)}/{commit_id}")
        if not self._is_free(commit_id):
            raise RuntimeError(
                f"another writer changed {self._path} during batch {batch!r}; apply it again"
            )
        files.write_text(
            self._spark, self._marker_path(commit_id), json.dumps(asdict(marker))
        )
        if self._keep:
            self._written.append((marker, folder))
            while (
                len(self._written) > self._keep
                and self._written[0][0].number < self._written[-self._keep][0].base
            ):
                self._written.popleft()[1].remove()
        return True


def read_folders(spark: SparkSession, schema: str, folders: list[str]) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_local_dataframe(spark, [], schema)
    )


class _Table:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, keep: int | None = None
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._log = BatchLog(spark, path, keep)

    def _read(self, folders: list[str]) -> DataFrame:
        return read_folders(
            self._spark, self._schema, [f"{folder}/rows" for folder in folders]
        )


class AppendTable(_Table):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._read(self._log.folders())

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows appended by ``batch``."""
        return self._read(self._log.version(batch))

    def append(self, batch: str, rows: DataFrame, content: str | None = None) -> bool:
        """Append ``rows``. Return False without writing if the batch is already committed."""
        return self._log.apply(
            batch, lambda folder: rows.write.parquet(f"{folder}/rows"), content
        )


class DailyTable(_Table):
    """Stream history partitioned by the integer column ``day``, so a batch reads only the partitions it needs."""

    def append(self, batch: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` unless the batch is already committed, and return the batch's stored rows."""
        self._log.apply(
            batch,
            lambda folder: rows.write.partitionBy("day").parquet(f"{folder}/rows"),
        )
        # The day index lists only committed batches. If a batch fails before it is indexed, its replay indexes it here.
        folder = self._log.find(batch).folder
        for day in files.GlobMatches(self._spark, f"{self._path}/{folder}/rows/day=*"):
            files.touch(self._spark, f"{self._path}/days/{day}/{folder}")
        return self._read([f"{self._path}/{folder}"]).drop("day")

    def read_days(self, days: Iterable[int], without: str) -> DataFrame:
        """Read the given day partitions, excluding rows from the batch named by ``without``."""
        excluded_commit = self._log.find(without)
        folders = [
            f"{self._path}/{folder}/rows/day={day}"
            for day in sorted(set(days))
            for folder in files.GlobMatches(
                self._spark, f"{self._path}/days/day={day}/data-*"
            )
            if not excluded_commit or folder != excluded_commit.folder
        ]
        return read_folders(self._spark, self._schema, folders)


class VersionedTable(_Table):
    """A table in which each batch writes a full snapshot as a new version."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, RETAINED_VERSIONS)

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the version written by batch ``as_of`` (default: latest). The table is empty until the first commit."""
        return self._read(self._log.version(as_of))

    def update(
        self,
        batch: str,
        transform: Callable[[DataFrame], DataFrame],
        content: str | None = None,
    ) -> bool:
        """Replace the rows with ``transform(rows)``. Return False without writing if the batch is already committed."""
        return self._log.apply(
            batch,
            lambda folder: transform(self.read()).write.parquet(f"{folder}/rows"),
            content,
        )

    def bring_to(
        self, target_state: str, transform: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Call `update` unless the latest version is at ``target_state``. Reverting to an earlier state is allowed."""
        latest = self._log.find()
        return not (latest and latest.content == target_state) and self.update(
            uuid4().hex, transform, target_state
        )


class MergedTable(_Table):
    """A merge-on-read table that ``merge`` reduces to one row per key. Most batches write only a delta."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_deltas: int,
    ):
        super().__init__(spark, path, schema, RETAINED_VERSIONS)
        self._merge = merge
        self._max_deltas = max_deltas

    def read(self) -> DataFrame:
        """Read the merged rows of all committed batches."""
        return self._merge(self._read(self._log.version()))

    def upsert(self, batch: str, rows: DataFrame) -> bool:
        """Merge ``rows`` into the table. Return False without writing if the batch is already committed."""
        current_folders = self._log.version()
        as_delta = len(current_folders) <= self._max_deltas
        merged = self._merge(
            self._read([] if as_delta else current_folders).union(rows)
        )
        return self._log.apply(
            batch,
            lambda folder: merged.write.parquet(f"{folder}/rows"),
            as_delta=as_delta,
        )
