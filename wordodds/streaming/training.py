"""Incremental model training from a file stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordodds.operators.documents import tokenize
from wordodds.operators.model import count_by_class
from wordodds.sources.layouts import parse_corpus_lines
from wordodds.sources.models import ModelStore
from wordodds.storage.batches import MAX_STREAM_DELTAS, AppendTable
from wordodds.streaming.runner import start


class ContinuousTraining:
    """Incrementally updates a stored model from a stream of corpus lines.

    Identical lines count as separate documents, so no deduplication state is kept. Each batch writes only its own
    counts as a delta. After ``max_deltas`` deltas, the next batch compacts them into the model.
    """

    def __init__(self, store: ModelStore, max_deltas: int = MAX_STREAM_DELTAS):
        self.store = store
        self.max_deltas = max_deltas
        self.malformed = AppendTable(
            store.spark, f"{store.path}/malformed", "file_name string, line string"
        )

    def handle(self, batch_name: str, lines_df: DataFrame) -> None:
        """Quarantine a batch's malformed lines and add the counts from its valid lines to the model."""
        parsed = parse_corpus_lines(lines_df)
        self.malformed.append(batch_name, parsed.rejected)
        counts = count_by_class(tokenize(parsed.valid), self.store.classes)
        self.store.add_counts(batch_name, counts, max_deltas=self.max_deltas)

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the training query on a stream of corpus lines."""
        return start(lines_df, self.store.path, self.handle, interval)

    def read(self) -> DataFrame:
        """Return the current model's count ``n``, ``loglik`` and ``logprior`` for each ``class`` and ``token``."""
        model = self.store.load()
        return model.with_estimates(model.term_counts()).select(
            "class", "token", "n", "loglik", "logprior"
        )
