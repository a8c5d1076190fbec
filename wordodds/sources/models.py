"""Saving and loading models.

A saved model is a directory with three tables:

* ``term_counts``: one row per vocabulary token, with its total count and non-zero per-class counts;
* ``class_statistics``: the document and token counts of each class;
* ``corpus_statistics``: a single row, written last so that a partially saved model cannot be loaded.
"""

import posixpath
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    map_filter,
    map_from_arrays,
)

from wordodds.classes import NEWS_CLASSES, normalize_classes
from wordodds.functions.labels import class_names
from wordodds.operators.lookup import LookupTable
from wordodds.operators.model import Model, ModelStatistics, model_from_counts
from wordodds.sources.corpus import validate_format
from wordodds.sources.layouts import ParsedLines, format_count_line, parse_count_lines
from wordodds.sources.text import read_lines, write_lines
from wordodds.storage import files
from wordodds.storage.batches import RETAINED_VERSIONS, BatchLog, read_folders
from wordodds.storage.local import create_local_dataframe
from wordodds.storage.scratch import Store, materialize

TERM_COUNTS_SCHEMA = "token string, total bigint, counts map<string, bigint>"
CLASS_STATISTICS_SCHEMA = "class string, class_docs bigint, class_tokens bigint"
# The last two columns record the size of term_counts, which determines the join strategy.
CORPUS_STATISTICS_SCHEMA = "n_docs bigint, vocab_size bigint, smoothing double, token_rows bigint, token_bytes bigint"
COUNTERS_SCHEMA = "counter_name string, amount bigint"


def _read_counts(spark: SparkSession, path: str, classes: Sequence[str]) -> DataFrame:
    sparse, zero = col("counts"), lit(0)
    dense = array(*(coalesce(sparse[name], zero) for name in classes))
    return (
        spark.read.schema(TERM_COUNTS_SCHEMA)
        .parquet(f"{path}/term_counts")
        .withColumn("counts", dense)
    )


def _store_counts(path: str, classes: Sequence[str], rows: DataFrame) -> DataFrame:
    if dict(rows.dtypes)["counts"] != "array<bigint>":
        raise ValueError("only a model of whole counts can be saved")
    sparse = map_filter(
        map_from_arrays(class_names(classes), "counts"), lambda _, n: n != 0
    )
    rows.select("token", "total", sparse.alias("counts")).write.parquet(
        f"{path}/term_counts"
    )
    return _read_counts(rows.sparkSession, path, classes)


def _store_statistics(model: Model, path: str) -> None:
    stats, table = model.statistics, model.table
    corpus_row = (
        stats.n_docs,
        stats.vocab_size,
        stats.smoothing,
        table.n_rows,
        table.key_bytes,
    )
    corpus_statistics = create_local_dataframe(
        table.rows.sparkSession, [corpus_row], CORPUS_STATISTICS_SCHEMA
    )
    model.class_statistics().coalesce(1).write.parquet(f"{path}/class_statistics")
    corpus_statistics.write.parquet(f"{path}/corpus_statistics")


def save_model(model: Model, path: str) -> None:
    """Write a model to a directory that does not already contain one."""
    _store_counts(path, model.classes, model.table.rows)
    _store_statistics(model, path)


def _build_model_at_path(path: str, counts: DataFrame, classes: Sequence[str]) -> Model:
    """Build a model from a count table, writing the counts directly to the model directory."""
    return model_from_counts(counts, classes, partial(_store_counts, path, classes))


def save_counts_as_model(counts: DataFrame, classes: Sequence[str], path: str) -> None:
    """Save a count table as a model without an intermediate copy.

    If there are no tokens, this raises an error and leaves the saved model incomplete.
    """
    model = _build_model_at_path(path, counts, classes)
    model.statistics.require_usable()
    _store_statistics(model, path)


def _merge_deltas(
    model: Model,
    delta_folders: Sequence[str],
    *counts: DataFrame,
    store: Store = materialize,
) -> Model:
    """Return the model merged with the count tables in ``delta_folders`` and any additional ``counts``."""
    spark = model.table.rows.sparkSession
    deltas = [
        *(_read_counts(spark, folder, model.classes) for folder in delta_folders),
        *counts,
    ]
    if not deltas:
        return model
    merged = model_from_counts(
        model.counts_plus(reduce(DataFrame.unionByName, deltas)), model.classes, store
    )
    return merged.with_smoothing(model.statistics.smoothing)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model or the latest `ModelStore` version. Only the statistics are collected to the driver."""
    if not files.GlobMatches(spark, f"{path}/corpus_statistics/part-*"):
        if folders := BatchLog(spark, path).version():
            return _merge_deltas(load_model(spark, folders[0]), folders[1:])
        raise FileNotFoundError(f"{path} holds no completely saved model")
    # Collect both small tables in one job. Each row has nulls in the other table's columns.
    reader = spark.read.schema(f"{CLASS_STATISTICS_SCHEMA}, {CORPUS_STATISTICS_SCHEMA}")
    statistics = reader.parquet(
        f"{path}/class_statistics", f"{path}/corpus_statistics"
    ).collect()
    [corpus] = [row for row in statistics if row["class"] is None]
    classes, class_docs, class_tokens = zip(
        *sorted(row[:3] for row in statistics if row is not corpus)
    )
    rows = _read_counts(spark, path, classes)
    return Model(
        LookupTable(
            rows, "token", len(classes) + 1, corpus.token_rows, corpus.token_bytes
        ),
        ModelStatistics(
            classes,
            list(class_docs),
            list(class_tokens),
            corpus.n_docs,
            corpus.vocab_size,
            corpus.smoothing,
        ),
    )


class ModelStore:
    """A versioned model store updated in named batches. A complete version is readable at all times."""

    def __init__(
        self, spark: SparkSession, path: str, classes: Sequence[str] = NEWS_CLASSES
    ):
        self.spark = spark
        self.path = path
        self.classes = normalize_classes(classes)
        self._log = BatchLog(spark, path, RETAINED_VERSIONS)

    def _version(self, as_of: str | None) -> list[str]:
        if folders := self._log.version(as_of):
            return folders
        raise FileNotFoundError(f"{self.path} has no finished batch")

    def _load_whole(self, folder: str) -> Model:
        model = load_model(self.spark, folder)
        if model.classes != self.classes:
            raise ValueError(
                f"the model in {self.path} has the classes {model.classes}, not {self.classes}"
            )
        return model

    def version_id(self, as_of: str | None = None) -> str:
        """Return the unique ID of the latest version, or of the version written by batch ``as_of``."""
        return posixpath.basename(self._version(as_of)[-1])

    def load(self, as_of: str | None = None) -> Model:
        """Load the latest version, or the version written by batch ``as_of``."""
        snapshot_folder, *delta_folders = self._version(as_of)
        return _merge_deltas(self._load_whole(snapshot_folder), delta_folders)

    def put(self, batch: str, model: Model) -> bool:
        """Commit ``model`` as the latest version. Return False without writing if the batch was already applied."""
        return self._log.apply(batch, partial(save_model, model))

    def _notes_folder(self, name: str, batch_folder: str) -> str:
        return f"{self.path}/notes/{name}/{posixpath.basename(batch_folder)}"

    def notes(self, name: str, schema: str) -> DataFrame:
        """Read the metadata table ``name`` across all committed batches."""
        folders = (self._notes_folder(name, folder) for folder in self._log.folders())
        return read_folders(
            self.spark,
            schema,
            [folder for folder in folders if files.exists(self.spark, folder)],
        )

    def add_counts(
        self,
        batch: str,
        counts: DataFrame,
        content: str | None = None,
        notes: Mapping[str, DataFrame] | None = None,
        max_deltas: int = 0,
    ) -> bool:
        """Add a count table to the latest version. Return False without writing if the batch was already applied.

        ``content`` is the digest of the batch's rows. ``notes`` are batch metadata tables, which never expire and share
        a commit marker with the counts. Up to ``max_deltas`` consecutive batches are stored as deltas, which `load`
        merges on read; the next batch writes a full snapshot.
        """
        version_folders = self._log.version()
        as_delta = 0 < len(version_folders) <= max_deltas

        def write_batch(folder: str) -> None:
            for name, rows in (notes or {}).items():
                rows.write.parquet(self._notes_folder(name, folder))
            store = partial(_store_counts, folder, self.classes)
            if not version_folders:
                _store_statistics(
                    _build_model_at_path(folder, counts, self.classes), folder
                )
            elif as_delta:
                self._load_whole(version_folders[0]).require_whole_vocabulary()
                store(counts)
            else:
                _store_statistics(
                    _merge_deltas(
                        self._load_whole(version_folders[0]),
                        version_folders[1:],
                        counts,
                        store=store,
                    ),
                    folder,
                )

        return self._log.apply(batch, write_batch, content, as_delta)


def write_counters(
    spark: SparkSession, counters: Mapping[str, int], path: str, file_format: str
) -> None:
    """Write a model's totals to a new directory, as Parquet or as tab-separated name and amount lines."""
    validate_format(file_format)
    totals = create_local_dataframe(spark, counters.items(), COUNTERS_SCHEMA).coalesce(
        1
    )
    if file_format == "text":
        write_lines(totals, concat_ws("\t", "counter_name", "amount"), path)
    else:
        totals.write.parquet(path)


def read_counters(spark: SparkSession, path: str) -> DataFrame:
    """Read counters written by `write_counters`, detecting the file format."""
    reader = spark.read.schema(COUNTERS_SCHEMA)
    if files.GlobMatches(spark, f"{path}/*.txt"):
        return reader.csv(path, sep="\t", mode="FAILFAST")
    return reader.parquet(path)


def write_count_lines(model: Model, path: str, num_files: int | None = None) -> None:
    """Write a model's term counts to a new directory as count lines."""
    write_lines(model.term_counts(), format_count_line(), path, num_files)


def read_count_lines(
    spark: SparkSession, path: str, classes: Sequence[str]
) -> ParsedLines:
    """Parse count lines from one model's directory or all ``model_name`` partitions, keeping model and file names."""
    return parse_count_lines(read_lines(spark, path, "model_name"), classes)
