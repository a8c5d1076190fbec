"""Shared input helpers for the built-in jobs."""

from contextlib import ExitStack
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from wordodds.classes import NEWS_CLASSES
from wordodds.functions.labels import is_labelled
from wordodds.operators.documents import tokenize
from wordodds.operators.feed import deduplicate_stories
from wordodds.operators.model import Model, train
from wordodds.operators.scoring import predict, score
from wordodds.sources.layouts import ParsedLines, parse_corpus_lines, parse_count_lines
from wordodds.sources.tables import (
    read_table,
    repartition_if_low_parallelism,
    table_path,
)
from wordodds.storage.batches import content_digest
from wordodds.storage.scratch import new_scratch_path


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output directory, defaulting to a new scratch path."""
    return output or new_scratch_path(spark, "output")


class Inputs:
    """Reader for a directory of input tables, with the initial processing steps shared across jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, table_name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.folder, table_name)

    def version(self, table_name: str) -> str:
        """Return a content-based table version. It changes whenever a row does, so it can serve as a batch ID."""
        return f"{table_name} {content_digest(self.table(table_name))}"

    def spread(self, df: DataFrame, table_name: str) -> DataFrame:
        """Repartition ``df`` across all cores if its source table is small."""
        return repartition_if_low_parallelism(df, table_path(self.folder, table_name))

    def _accept(self, lines: ParsedLines, table_name: str) -> DataFrame:
        return lines.valid

    def corpus(self, table_name: str, *extra_cols: str) -> DataFrame:
        """Return a corpus table's valid lines, with ``doc_id``, ``labels``, ``body`` and any ``extra_cols``."""
        valid_lines = self._accept(
            parse_corpus_lines(self.table(table_name)), table_name
        )
        return self.spread(
            valid_lines.select("doc_id", "labels", "body", *extra_cols), table_name
        )

    def training(self) -> DataFrame:
        """Return the tokenized training documents."""
        return tokenize(self.corpus("train_lines"))

    def test(self) -> DataFrame:
        """Return the tokenized test documents."""
        return tokenize(self.corpus("test_lines"))

    def model(self, allow_empty: bool = False) -> Model:
        """Train a model for the news classes on the training documents."""
        return train(self.training(), NEWS_CLASSES, allow_empty=allow_empty)

    def scored(self) -> DataFrame:
        """Train a model and score the test documents."""
        return score(self.test(), self.model())

    def predictions(self) -> DataFrame:
        """Return the scored test documents with their predictions."""
        return predict(self.scored(), NEWS_CLASSES)

    def labelled_stories(self, condition: Column | str = "true") -> DataFrame:
        """Return the labelled feed stories that match ``condition``, deduplicated."""
        return deduplicate_stories(
            self.table("feed_docs").filter(is_labelled("label_text")).filter(condition)
        )

    def saved_counts(self) -> DataFrame:
        """Return the valid count lines of all saved models."""
        return self._accept(
            parse_count_lines(self.table("count_lines"), NEWS_CLASSES), "count_lines"
        )


class Workspace(Inputs):
    """Context manager that extends `Inputs` for jobs with an output directory.

    On exit, any lines rejected by a table's parser are quarantined in that directory.
    """

    def __init__(self, spark: SparkSession, folder: str, output: str | None):
        super().__init__(spark, folder)
        self.output = output_folder(spark, output)
        self._open_tables = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._open_tables.__exit__(*exc_info)

    def _accept(self, lines: ParsedLines, table_name: str) -> DataFrame:
        return self._open_tables.enter_context(
            lines.screened(f"{self.output}/rejected/{table_name}")
        )
