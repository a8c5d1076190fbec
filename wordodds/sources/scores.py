"""Saving and loading scores and predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordodds.sources.corpus import validate_format
from wordodds.sources.layouts import ParsedLines, parse_score_lines, format_score_line
from wordodds.sources.text import read_lines, write_lines, write_parquet

SCORE_COLUMNS = ("labels", "doc_id", "class", "score")


def write_scores(
    scores: DataFrame,
    path: str,
    file_format: str = "text",
    num_files: int | None = None,
) -> None:
    """Write ``labels``, ``doc_id``, ``class`` and ``score`` to a new directory, as score lines or Parquet.

    Output is partitioned by ``run_name`` if present. In text format, labels must not contain tabs or line breaks.
    """
    validate_format(file_format)
    partition_cols = ["run_name"] if "run_name" in scores.columns else []
    if file_format == "text":
        write_lines(
            scores, format_score_line("class"), path, num_files, *partition_cols
        )
    else:
        write_parquet(
            scores.select(*SCORE_COLUMNS, *partition_cols),
            path,
            num_files,
            *partition_cols
        )


def write_predictions(
    predictions: DataFrame,
    path: str,
    file_format: str = "text",
    num_files: int | None = None,
) -> None:
    """Write predictions in the score format, using ``prediction`` as the class."""
    write_scores(
        predictions.withColumnRenamed("prediction", "class"),
        path,
        file_format,
        num_files,
    )


def read_scores(
    spark: SparkSession,
    path: str,
    classes: Sequence[str],
    file_format: str = "text",
    set_aside: str | None = None,
) -> DataFrame:
    """Read the scores of a single run.

    For text input, IDs are strings and malformed lines raise an error unless ``set_aside`` specifies a quarantine
    directory.
    """
    validate_format(file_format)
    if file_format == "parquet":
        return spark.read.parquet(path).select(*SCORE_COLUMNS)
    return (
        parse_score_lines(read_lines(spark, path), classes)
        .accept(set_aside)
        .select(*SCORE_COLUMNS)
    )


def read_predictions(
    spark: SparkSession,
    path: str,
    classes: Sequence[str],
    file_format: str = "text",
    set_aside: str | None = None,
) -> DataFrame:
    """Read predictions written by `write_predictions`."""
    return read_scores(spark, path, classes, file_format, set_aside).withColumnRenamed(
        "class", "prediction"
    )


def read_runs(spark: SparkSession, path: str, classes: Sequence[str]) -> ParsedLines:
    """Parse score lines from one run's directory or all ``run_name`` partitions, keeping run and file names."""
    return parse_score_lines(read_lines(spark, path, "run_name"), classes)
