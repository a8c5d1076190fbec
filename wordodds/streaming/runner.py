"""File stream readers and helpers that write their micro-batches to idempotent tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wordodds.functions.times import epoch_day
from wordodds.sources.tables import FEED_SCHEMA, LABEL_CHANGES_SCHEMA
from wordodds.sources.text import source_file_name
from wordodds.storage import scratch
from wordodds.storage.batches import DailyTable

# Callback that takes a batch name, which is stable across replays, and the batch DataFrame.
BatchHandler = Callable[[str, DataFrame], object]


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream stories from the Parquet files under ``path``."""
    return _create_stream_reader(spark, FEED_SCHEMA, files_per_batch).parquet(path)


def read_label_changes(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream label changes from the Parquet files under ``path``."""
    return _create_stream_reader(spark, LABEL_CHANGES_SCHEMA, files_per_batch).parquet(
        path
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files under ``path`` as rows of ``file_name`` and ``line``."""
    lines_df = _create_stream_reader(spark, "line string", files_per_batch).text(path)
    return lines_df.select(source_file_name().alias("file_name"), "line")


def start(
    stream_df: DataFrame,
    output_path: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if it is None, processes all available data and stops.

    The checkpoint is stored with the tables in ``output_path`` because batch names are only valid for that checkpoint.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(spark):
            handler(f"stream-{batch_id}", batch_df)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_path}/checkpoint"
    )
    return writer.trigger(**trigger).start()


def collect_distinct_days(df: DataFrame) -> list[int]:
    """Collect the distinct ``day`` values to the driver. The result is small: at most one value per calendar day."""
    return [day for (day,) in df.select("day").distinct().collect()]


def deduplicate_against_seen(
    df: DataFrame, key_cols: Sequence[str], seen_df: DataFrame
) -> DataFrame:
    """Deduplicate on ``key_cols`` and drop keys already in ``seen_df``.

    Duplicates are first dropped map-side, and the remaining rows are shuffled once.
    """
    return df.dropDuplicates(list(key_cols)).join(seen_df, list(key_cols), "left_anti")


def start_deduplicated(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    output_path: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query like `start`, processing only the first record per key, however late it or its duplicates arrive.

    Duplicates must have the same ``time_col`` value as the original: seen keys are stored by day, and each batch is
    checked only against the days it contains. Each deduplicated batch is materialized once, so the handler can reuse
    it without recomputation.
    """
    spark = stream_df.sparkSession
    seen_table = DailyTable(
        spark,
        f"{output_path}/seen",
        stream_df.select(*key_cols).schema.toNullable().toDDL(),
    )

    def process_new_records(batch_name: str, batch_df: DataFrame) -> None:
        dated_df = batch_df.withColumn("day", epoch_day(time_col))
        new_df = scratch.materialize(
            deduplicate_against_seen(
                dated_df,
                key_cols,
                seen_table.read_days(collect_distinct_days(dated_df), batch_name),
            ),
            reader=spark,
        )
        handler(batch_name, new_df.drop("day"))
        seen_table.append(batch_name, new_df.select(*key_cols, "day"))

    return start(stream_df, output_path, process_new_records, interval)
