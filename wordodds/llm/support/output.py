"""Binary file output from Spark tasks to a shared directory, on any file system that PyArrow supports."""

from typing import Self
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from wordodds.storage import files


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory, which must not already exist, and return its fully qualified path."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    files.make_folder(spark, path)
    return files.qualify_path(spark, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe="/:@"))


def open_input(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


class AtomicTaskFile:
    """A task output file that is written to a temporary path and renamed on success.

    The final name contains the partition id, a sequence number and a content digest. This makes retries idempotent: a
    retried task can only overwrite a file with identical content, so it never changes another attempt's output.
    """

    def __init__(self, output_dir: str, sequence_number: int, suffix: str):
        self._file_system, self._folder = _resolve_filesystem(output_dir)
        self._stem = f"part-{TaskContext.get().partitionId():06d}-{sequence_number:05d}"
        self._suffix = suffix
        self._draft = f"{self._folder}/_draft-{uuid4().hex}"
        self._digest = xxhash.xxh3_64()
        self.size = 0

    def __enter__(self) -> Self:
        self._stream = self._file_system.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type is None:
            self._file_system.move(self._draft, f"{self._folder}/{self.name}")
        else:
            self._file_system.delete_file(self._draft)

    @property
    def name(self) -> str:
        """The file name, final once all data is written. Names sort by partition id and sequence number."""
        return f"{self._stem}-{self._digest.hexdigest()}{self._suffix}"

    def append(self, data: bytes) -> int:
        """Write ``data`` and return the offset at which it starts."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data)
