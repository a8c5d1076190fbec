"""Schemas and readers for the jobs' Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from wordodds.storage import files

CORPUS_LINES_SCHEMA = "doc_id bigint, file_name string, line string"
FEED_SCHEMA = "doc_id bigint, wire string, published_at timestamp_ntz, received_at timestamp_ntz, label_text string, body string"
LABEL_CHANGES_SCHEMA = (
    "change_id bigint, doc_id bigint, changed_at timestamp_ntz, label_text string"
)

# Timestamps are UTC values stored without a time zone, so results do not depend on the session time zone.
SCHEMAS = {
    "train_lines": CORPUS_LINES_SCHEMA,
    "test_lines": CORPUS_LINES_SCHEMA,
    "corpus_files": "file_name string, file_text string",
    "feed_docs": FEED_SCHEMA,
    "label_changes": LABEL_CHANGES_SCHEMA,
    "topic_codes": "topic_code string, parent_code string, title string",
    "count_lines": "model_name string, file_name string, line string",
    "model_counters": "model_name string, task_name string, counter_name string, amount bigint",
    "token_score_lines": "file_name string, line string",
    "score_lines": "run_name string, file_name string, line string",
    "prediction_lines": "run_name string, file_name string, line string",
    "documents": "doc_id bigint, text string, lang string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}

# Spark's default minimum split size and the default maximum row group size of Parquet writers.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
MAX_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def _has_low_parallelism(spark: SparkSession, path: str, cores: int) -> bool:
    bytes_per_core = files.size_in_bytes(spark, path) / cores
    if not SMALLEST_SPLIT_BYTES <= bytes_per_core < MAX_ROW_GROUP_BYTES:
        return bytes_per_core < SMALLEST_SPLIT_BYTES
    # Between the thresholds, parallelism depends on the row groups, which cannot be split.
    # Counting the non-empty partitions reads no columns.
    return (
        spark.read.parquet(path).select(spark_partition_id()).distinct().count()
        <= cores / 2
    )


def repartition_if_low_parallelism(corpus: DataFrame, path: str) -> DataFrame:
    """Repartition a corpus across all cores if only a few tasks scan ``path``. Large tables are not shuffled."""
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    return (
        corpus.repartition(cores, "doc_id")
        if _has_low_parallelism(corpus.sparkSession, path, cores)
        else corpus
    )
