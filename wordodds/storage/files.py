"""Utilities for any file system that Spark can read, using the session's Hadoop configuration."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class GlobMatches(Sequence[str]):
    """The sorted names matching a glob pattern, fetched lazily from the JVM."""

    def __init__(self, spark: SparkSession, pattern: str):
        fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
        self._statuses = fs.globStatus(hadoop_path) or ()

    def __len__(self) -> int:
        return len(self._statuses)

    def __getitem__(self, index: int) -> str:
        return self._statuses[index].getPath().getName()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_range(spark: SparkSession, path: str, start: int, length: int) -> bytes:
    """Read up to ``length`` bytes from a file at offset ``start``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(start)
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, failing if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as UTF-8 using `write_bytes`."""
    write_bytes(spark, path, text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if ``target`` already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def finish_move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder or resume an interrupted move. Object stores move folders non-atomically, by copying each file."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.exists(source_path):
        return
    if not exists(spark, target):
        rename(spark, source, target)
    elif fs.getFileStatus(source_path).isDirectory():
        for name in [
            status.getPath().getName() for status in fs.listStatus(source_path)
        ]:
            finish_move(spark, f"{source}/{name}", f"{target}/{name}")
    elif size_in_bytes(spark, source) != size_in_bytes(spark, target):
        raise FileExistsError(f"{target} is not a whole copy of {source}")


class OwnedFolder:
    """A new, randomly named folder. Only these folders are ever deleted, and only by the process that created them."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including its scheme."""
        return self._file_system.makeQualified(self._location).toUri().toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)
