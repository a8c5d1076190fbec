"""Classify a live feed with a fixed model and monitor the model's performance.

Scoring aggregates a document's tokens, which all arrive in the same micro-batch. It therefore runs as a stateless batch
computation on each micro-batch, using the same operators as all other scoring.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from wordodds.functions.labels import has_class, is_labelled
from wordodds.functions.times import epoch_micros, to_micros
from wordodds.operators.documents import occurrences, tokenize
from wordodds.operators.feed import as_corpus
from wordodds.operators.inspection import vocabulary
from wordodds.operators.lookup import lookup_join
from wordodds.operators.model import Model
from wordodds.operators.scoring import classify
from wordodds.sources.tables import FEED_SCHEMA
from wordodds.storage.batches import (
    MAX_STREAM_DELTAS,
    AppendTable,
    MergedTable,
    VersionedTable,
)
from wordodds.streaming.runner import start_deduplicated

PREDICTIONS_SCHEMA = "doc_id bigint, wire string, prediction string, score double"
REPORT_SCHEMA = "published_day date, prediction string, n_docs bigint, late_docs bigint, labelled bigint, correct bigint"
UNSEEN_TOKENS_SCHEMA = (
    "token string, n bigint, n_docs bigint, first_day date, last_day date"
)


def classify_batch(corpus: DataFrame, model: Model) -> DataFrame:
    """Classify one micro-batch, which is usually far smaller than the model."""
    documents = tokenize(corpus)
    return classify(documents, model.for_documents(documents))


class FeedJob(ABC):
    """Base class for jobs that process a deduplicated story feed and store their tables under ``output``."""

    def __init__(self, model: Model, output: str):
        self.spark = model.table.rows.sparkSession
        self.model = model
        self.output = output

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of stories."""
        return start_deduplicated(
            feed, ["doc_id"], "received_at", self.output, self.handle, interval
        )

    @abstractmethod
    def handle(self, batch: str, stories: DataFrame) -> None:
        """Process one micro-batch of new stories."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results committed so far."""


class FeedClassifier(FeedJob):
    """Appends one prediction for each story that has at least one token."""

    def __init__(self, model: Model, output: str):
        super().__init__(model, output)
        self._predictions = AppendTable(
            self.spark, f"{output}/predictions", PREDICTIONS_SCHEMA
        )

    def handle(self, batch: str, stories: DataFrame) -> None:
        self._predictions.append(
            batch, classify_batch(stories.select("doc_id", "wire", "body"), self.model)
        )

    def read(self) -> DataFrame:
        return self._predictions.read()


class DailyClassReport(FeedJob):
    """Reports volume and accuracy by publication day and predicted class. Late stories count, however old they are."""

    def __init__(
        self,
        model: Model,
        output: str,
        lateness_threshold: timedelta = timedelta(hours=24),
    ):
        super().__init__(model, output)
        self.late_after = lateness_threshold
        self.undated = AppendTable(self.spark, f"{output}/undated", FEED_SCHEMA)
        self._report = VersionedTable(self.spark, f"{output}/report", REPORT_SCHEMA)

    def handle(self, batch: str, stories: DataFrame) -> None:
        self.undated.append(batch, stories.filter("published_at IS NULL"))
        dated_stories = as_corpus(stories.filter("published_at IS NOT NULL")).select(
            "doc_id",
            "labels",
            expr("date(published_at) AS published_day"),
            (
                epoch_micros("received_at") - epoch_micros("published_at")
                > to_micros(self.late_after)
            ).alias("is_late"),
            "body",
        )
        flags = (
            lit(True),
            col("is_late"),
            is_labelled("labels"),
            has_class("labels", "prediction"),
        )
        increments = classify_batch(dated_stories, self.model).select(
            "published_day", "prediction", *(flag.cast("bigint") for flag in flags)
        )

        def merge_counts(report: DataFrame) -> DataFrame:
            return (
                report.union(increments)
                .groupBy("published_day", "prediction")
                .sum()
                .toDF(*report.columns)
            )

        self._report.update(batch, merge_counts)

    def read(self) -> DataFrame:
        return self._report.read().withColumn(
            "accuracy", try_divide("correct", "labelled")
        )


def _merge_unseen_tokens(tokens: DataFrame) -> DataFrame:
    merged = tokens.groupBy("token").agg(
        F.sum("n"), F.sum("n_docs"), F.min("first_day"), F.max("last_day")
    )
    return merged.toDF(*tokens.columns)


class UnseenTokens(FeedJob):
    """Tracks the feed's out-of-vocabulary tokens, with their counts and first-seen and last-seen dates."""

    def __init__(self, model: Model, output: str, max_deltas: int = MAX_STREAM_DELTAS):
        super().__init__(model, output)
        self._tokens = MergedTable(
            self.spark,
            f"{output}/tokens",
            UNSEEN_TOKENS_SCHEMA,
            _merge_unseen_tokens,
            max_deltas,
        )

    def handle(self, batch: str, stories: DataFrame) -> None:
        documents = tokenize(
            stories.selectExpr("doc_id", "date(received_at) AS day", "body")
        )
        unseen_tokens = (
            lookup_join(
                documents, vocabulary(self.model.for_documents(documents)), occurrences
            )
            .filter("is_known IS NULL")
            .groupBy("token", "doc_id", "day")
            .count()
            .selectExpr("token", "count", "1L", "day", "day")
        )
        self._tokens.upsert(batch, unseen_tokens)

    def read(self) -> DataFrame:
        return self._tokens.read()
