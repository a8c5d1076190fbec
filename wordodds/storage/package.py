"""Distribute this package's Python source to the executors."""

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from wordodds.storage import files, scratch

_PACKAGE = __name__.partition(".")[0]
_shipped_application_ids: set[str] = set()


def _source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_application_ids:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = f"{scratch.new_application_scratch_path(spark, _PACKAGE)}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_application_ids.add(sc.applicationId)
