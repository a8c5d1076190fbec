"""Evaluate live predictions against the labels that editors assign shortly afterwards.

A story and its label changes may arrive out of order and arbitrarily late. A stream-stream join without a watermark
would keep every story body in state indefinitely. Instead, each batch appends its predictions and changes to narrow
tables partitioned by day, and a pair is evaluated in the batch where its second record arrives. A batch reads only the
partitions within the join window of its own rows, so a late row adds a few partitions rather than every day since.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from wordodds.functions.labels import has_class, is_labelled
from wordodds.functions.times import epoch_day, epoch_micros, to_micros
from wordodds.operators.lookup import lookup_join, build_lookup_table
from wordodds.operators.model import Model
from wordodds.storage.batches import AppendTable, DailyTable
from wordodds.streaming.monitoring import classify_batch
from wordodds.streaming.runner import collect_distinct_days, start_deduplicated

# Timestamps are in microseconds since the Unix epoch.
PREDICTIONS_SCHEMA = "doc_id bigint, received bigint, prediction string"
CHANGES_SCHEMA = "change_id bigint, doc_id bigint, changed bigint, label_text string"
CHECKS_SCHEMA = "change_id bigint, doc_id bigint, prediction string, is_correct boolean, delay_seconds bigint"


def _union_with_new_flag(
    existing_rows: DataFrame, new_rows: DataFrame, flag_col: str
) -> DataFrame:
    return existing_rows.withColumn(flag_col, lit(False)).unionByName(
        new_rows.withColumn(flag_col, lit(True))
    )


class DelayedLabelCheck:
    """Appends one check result per label change made within ``window`` after its story was received."""

    def __init__(
        self, model: Model, output: str, window: timedelta = timedelta(hours=48)
    ):
        spark = model.table.rows.sparkSession
        self.model = model
        self.output = output
        self._window = to_micros(window)
        self._days_apart = range(-(-window // timedelta(days=1)) + 1)
        self._predictions = DailyTable(
            spark, f"{output}/predictions", PREDICTIONS_SCHEMA
        )
        self._changes = DailyTable(spark, f"{output}/changes", CHANGES_SCHEMA)
        self._checks = AppendTable(spark, f"{output}/checks", CHECKS_SCHEMA)

    def start(
        self, feed: DataFrame, changes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of stories and a stream of label changes."""
        stories = feed.selectExpr(
            "true AS is_story", "doc_id AS id", "doc_id", "received_at AS time", "body"
        )
        labelled_changes = changes.filter(is_labelled("label_text")).selectExpr(
            "false AS is_story",
            "change_id AS id",
            "doc_id",
            "changed_at AS time",
            "label_text",
        )
        events = stories.unionByName(labelled_changes, allowMissingColumns=True)
        return start_deduplicated(
            events, ["is_story", "id"], "time", self.output, self.handle, interval
        )

    def handle(self, batch: str, events: DataFrame) -> None:
        """Process one micro-batch of new stories and label changes."""
        events = events.withColumns(
            {"day": epoch_day("time"), "time": epoch_micros("time")}
        )
        stories = events.filter("is_story").selectExpr(
            "doc_id", "time AS received", "day", "body"
        )
        changes = events.filter("NOT is_story").selectExpr(
            "id change_id", "doc_id", "time changed", "label_text", "day"
        )
        new_predictions = self._predictions.append(
            batch, classify_batch(stories, self.model).drop("score")
        )
        new_changes = self._changes.append(batch, changes)

        lookback_days = (
            day - offset
            for day in collect_distinct_days(changes)
            for offset in self._days_apart
        )
        lookahead_days = (
            day + offset
            for day in collect_distinct_days(stories)
            for offset in self._days_apart
        )
        existing_predictions = self._predictions.read_days(
            lookback_days, without=batch
        ).join(new_changes.select("doc_id").distinct(), "doc_id", "left_semi")
        predictions = _union_with_new_flag(
            existing_predictions, new_predictions, "is_new_story"
        )
        candidate_changes = _union_with_new_flag(
            self._changes.read_days(lookahead_days, without=batch),
            new_changes,
            "is_new_change",
        )
        joined = lookup_join(
            candidate_changes,
            build_lookup_table(predictions, "doc_id", 4),
            is_stored=True,
        )
        checks = joined.filter(
            f"(is_new_story OR is_new_change) AND changed - received BETWEEN 0 AND {self._window}"
        )
        self._checks.append(
            batch,
            checks.select(
                "change_id",
                "doc_id",
                "prediction",
                has_class("label_text", "prediction").alias("is_correct"),
                expr("(changed - received) DIV 1000000 AS delay_seconds"),
            ),
        )

    def read(self) -> DataFrame:
        """Read the check results committed so far."""
        return self._checks.read()
