"""Ingestion of raw corpus files into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wordodds.sources.layouts import corpus_fields, is_corpus_line, parse_corpus_lines
from wordodds.sources.text import numbered_lines

LINES_SCHEMA = "file_name string, line_number bigint, labels string, body string, line string, status string"


def ingest_corpus(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load a text file or folder into a new table at ``output`` and return every line with its ``status``.

    Valid documents go to the ``status=ok`` partition; malformed lines go verbatim to ``status=malformed``. The input is
    scanned twice: to count lines, then to write them. If ``strict``, a malformed line fails the job before the write.
    """
    with numbered_lines(spark, path, flagged=~is_corpus_line()) as (lines, n_malformed):
        if strict and n_malformed:
            parse_corpus_lines(lines).accept(set_aside=None)
        validation_columns = {
            "line": when(~is_corpus_line(), col("line")),
            "status": when(is_corpus_line(), "ok").otherwise("malformed"),
        }
        lines.withColumns(corpus_fields() | validation_columns).write.partitionBy(
            "status"
        ).parquet(output)
    ingested = spark.read.schema(LINES_SCHEMA).parquet(output)
    return ingested.select("file_name", "line_number", "status", "labels", "body")
