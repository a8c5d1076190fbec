"""Parsing, formatting and malformed-line handling for the three text line formats.

=========== ==================================================================
corpus line labels, a tab, the body (which may contain more tabs)
count line  class, a space, token, a tab, count
score line  ``<labels>``, labels, ``<id>``, document ID, a tab, class, a space, score
=========== ==================================================================
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

from wordodds.functions import ColumnOrName

# Tags that prefix the two fields of a score line's document key.
LABELS_TAG = "<labels>"
ID_TAG = "<id>"
# Numeric formats accepted in count lines and score lines.
COUNT_PATTERN = "[0-9]{1,15}"
SCORE_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[Ee][+-]?[0-9]+)?"
# Bytes buffered per partial aggregation, so a document's lines are combined even when interleaved with others.
MAX_AGGREGATION_BYTES = 16 * 1024 * 1024

_MALFORMED_LINE_PREFIX = "malformed line: "


class MalformedLineError(ValueError):
    """Raised when a line does not match its format and no quarantine directory was given."""


def _observed_no_invalid_lines(observation: Observation) -> bool:
    # Unlike ``Observation.get``, this does not block indefinitely if no job has read the lines.
    metrics = observation._jo.getRowOrEmpty()
    return (
        metrics.isDefined() and metrics.get().size() == 1 and metrics.get().get(0) == 0
    )


@dataclass(frozen=True)
class ParsedLines:
    """A DataFrame with a ``line`` column, a validation predicate and the expressions that extract its fields."""

    lines: DataFrame
    is_valid: Column
    fields: dict[str, Column]

    @property
    def valid(self) -> DataFrame:
        """The valid rows, with ``line`` replaced by the parsed fields."""
        return self.lines.filter(self.is_valid).withColumns(self.fields).drop("line")

    @property
    def rejected(self) -> DataFrame:
        """The rows that fail validation, unchanged."""
        return self.lines.filter(~self.is_valid.eqNullSafe(True))

    def _complaint(self) -> Column:
        columns = (
            substring(name, 1, 200).alias(name) if name == "line" else name
            for name in self.lines.columns
        )
        return concat(lit(_MALFORMED_LINE_PREFIX), to_json(struct(*columns)))

    def accept(self, set_aside: str | None) -> DataFrame:
        """Quarantine rejected rows in the new directory ``set_aside`` in a separate scan, then return the valid rows.

        If no directory is given, any rejected line raises `MalformedLineError`.
        """
        if set_aside is not None:
            self.rejected.write.parquet(set_aside)
        elif first_error := self.rejected.select(self._complaint()).first():
            raise MalformedLineError(first_error[0])
        return self.valid

    @contextmanager
    def screened(self, set_aside: str | None = None) -> Iterator[DataFrame]:
        """Yield the valid rows like `accept`, but without a separate validation scan.

        The first job on these rows inside the ``with`` block must read all of them. It also counts the rejected lines,
        which are written to ``set_aside`` only if there are any. If no directory is given, the job fails on the first
        rejected line.
        """
        if set_aside is not None:
            observation = Observation()
            observed_df = self.lines.observe(
                observation, count_if(~self.is_valid.eqNullSafe(True))
            )
            yield replace(self, lines=observed_df).valid
            if not _observed_no_invalid_lines(observation):
                self.rejected.write.parquet(set_aside)
            return
        try:
            yield replace(
                self,
                is_valid=when(self.is_valid, True).otherwise(
                    raise_error(self._complaint())
                ),
            ).valid
        except (PySparkException, Py4JJavaError) as error:
            if error_match := re.search(
                rf"{_MALFORMED_LINE_PREFIX}\{{.*\}}", str(error)
            ):
                raise MalformedLineError(error_match[0]) from error
            raise


def _class_name_pattern(classes: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, classes))})"


def is_corpus_line() -> Column:
    """Return a predicate that checks whether ``line`` contains a tab."""
    return expr(r"contains(line, '\t')")


def corpus_fields() -> dict[str, Column]:
    """Return expressions for ``labels`` and ``body``. Both are null if ``line`` is null or contains no tab."""
    return {
        "labels": expr(
            r"if(contains(line, '\t'), substring_index(line, '\t', 1), NULL)"
        ),
        "body": expr(r"get(split(line, '\t', 2), 1)"),
    }


def parse_corpus_lines(lines: DataFrame) -> ParsedLines:
    """Split corpus lines at their first tab into ``labels`` and ``body``."""
    return ParsedLines(lines, is_corpus_line(), corpus_fields())


def parse_count_lines(lines: DataFrame, classes: Sequence[str]) -> ParsedLines:
    """Parse ``class``, ``token`` and ``n`` from lines with exactly three fields delimited by ASCII whitespace."""
    is_valid = col("line").rlike(
        rf"\A\s*+{_class_name_pattern(classes)}\s++\S++\s++{COUNT_PATTERN}\s*+\z"
    )
    parts = regexp_extract_all("line", lit(r"\S+"), 0)
    return ParsedLines(
        lines,
        is_valid,
        {
            "class": get(parts, 0),
            "token": get(parts, 1),
            "n": get(parts, 2).try_cast("bigint"),
        },
    )


def format_count_line() -> Column:
    """Format the ``class``, ``token`` and ``n`` columns as a count line."""
    return expr(r"concat(class, ' ', token, '\t', string(n))")


def parse_score_lines(lines: DataFrame, classes: Sequence[str]) -> ParsedLines:
    """Parse ``labels``, ``doc_id`` (as a string), ``class`` and a finite ``score``. Labels end at the last ID tag."""
    key = substring_index("line", "\t", 1)
    value = substring_index("line", "\t", -1)
    doc_id = substring_index(key, ID_TAG, -1)
    score = substring_index(value, " ", -1).try_cast("double")
    pattern = rf"\A{LABELS_TAG}(?>[^\t]*?{ID_TAG})[^\t]*+\t{_class_name_pattern(classes)} {SCORE_PATTERN}\z"
    fields = {
        "labels": substring(
            key,
            len(LABELS_TAG) + 1,
            length(key) - length(doc_id) - len(LABELS_TAG + ID_TAG),
        ),
        "doc_id": doc_id,
        "class": substring_index(value, " ", 1),
        "score": score,
    }
    return ParsedLines(
        lines, col("line").rlike(pattern) & (F.abs(score) < float("inf")), fields
    )


def aggregate_score_lines(lines: DataFrame) -> DataFrame:
    """Aggregate lines that differ only in score into a representative ``line`` with ``n_lines`` and ``score_sum``.

    The representative is valid if and only if every line in its group is, so `parse_score_lines` only needs to validate
    a document's key once per group.
    """

    # Arrow validates and parses numbers faster than the JVM, and leaves the JVM free to decompress the files.
    def extract_scores(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = pc.split_pattern(batch["line"], " ", max_splits=1, reverse=True)
        raw_scores = parts.values.take(
            pc.subtract(parts.offsets[1:], 1)
        ).dictionary_encode()
        is_number = pc.match_substring_regex(
            raw_scores.dictionary, rf"\A{SCORE_PATTERN}\z"
        )
        score = (
            pc.if_else(is_number, raw_scores.dictionary, None)
            .cast("double")
            .take(raw_scores.indices)
        )
        is_scored = pc.and_(
            pc.is_finite(score), pc.equal(parts.value_lengths(), 2)
        ).fill_null(False)
        prefix = pc.if_else(is_scored, pc.list_element(parts, 0), batch["line"])
        return pa.record_batch(
            {
                "head": prefix,
                "is_scored": is_scored,
                "score": pc.if_else(is_scored, score, None),
            }
        )

    def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, n_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= MAX_AGGREGATION_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aggregations = [("score", "max"), ("score", "sum"), ([], "count_all")]
        for scores in buffer_batches(map(extract_scores, batches)):
            yield from scores.group_by(
                ["head", "is_scored"], use_threads=False
            ).aggregate(aggregations).to_batches()

    return (
        lines.select(col("line").cast("binary"))
        .mapInArrow(
            aggregate_batches,
            "head binary, is_scored boolean, score_max double, score_sum double, count_all long",
        )
        .groupBy("head", "is_scored")
        .agg(
            expr("max(score_max) AS top"),
            expr("sum(count_all) AS n_lines"),
            expr("sum(score_sum) AS total"),
        )
        .selectExpr(
            "concat_ws(' ', string(head), top) AS line", "n_lines", "total AS score_sum"
        )
    )


def score_key() -> Column:
    """Build a score line's document key (the text before the tab) from ``labels`` and ``doc_id``.

    The job fails if the key could not be parsed back: it contains a tab or line break, or its ID contains the ID tag.
    """
    key = concat_ws("", lit(LABELS_TAG), "labels", lit(ID_TAG), "doc_id")
    is_invalid = key.rlike(r"[\t\n\r]") | col("doc_id").cast("string").contains(ID_TAG)
    error_expr = raise_error(concat(lit("a score line cannot hold the key "), key))
    return when(is_invalid, error_expr).otherwise(key)


def _join_score_fields(
    key: ColumnOrName, class_name: ColumnOrName, score: ColumnOrName
) -> Column:
    return concat_ws("\t", key, concat_ws(" ", class_name, score))


def format_score_line(class_name: ColumnOrName) -> Column:
    """Format a row with ``labels``, ``doc_id`` and ``score`` as a score line, with no loss of precision."""
    return _join_score_fields(score_key(), class_name, "score")


def format_class_score_lines(
    key: ColumnOrName, classes: Sequence[str], scores: Column
) -> Column:
    """Format a `score_key` and an array of per-class scores as one string of newline-delimited score lines."""
    return concat_ws(
        "\n",
        *(
            _join_score_fields(key, lit(name), scores[i])
            for i, name in enumerate(classes)
        ),
    )
