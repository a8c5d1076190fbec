"""Split conversations into windows of complete turns.

Prefix sums of token counts determine how many turns fit the budget. Each window after the first begins with context:
the conversation's system turn and a few preceding turns. Context is excluded from the loss, so each assistant
response is a training target exactly once.

Conversations are partitioned into segments of consecutive turn numbers, and each segment receives the context it needs
from earlier ones. This distributes long conversations across tasks and limits the windows each task holds in memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, expr, lit, pmod, struct

from wordodds.llm.chat.template import (
    ROLE_DELIMITERS,
    SYSTEM_ROLE,
    TARGET_ROLE,
    WINDOW_START,
    escape,
    get_turn_delimiters,
)
from wordodds.llm.support.joins import store
from wordodds.llm.support.tasks import (
    Columns,
    iter_rows,
    map_partitions,
    text_or_empty,
    with_computed_columns,
)
from wordodds.llm.vocabulary import broadcast_definition, library_encoder

SEGMENT_TURNS = 4096

WINDOW_SCHEMA = (
    "conv_id bigint, segment bigint, window int, text string, n_tokens bigint, n_context_turns int, "
    "loss_spans array<struct<start: int, end: int>>, over_budget boolean, is_first boolean, is_last boolean"
)


@dataclass(frozen=True)
class Budget:
    """Per-window limits on tokens and on history turns repeated as context, excluding the system turn."""

    max_tokens: int = 2048
    history_turns: int = 2

    def __post_init__(self):
        if self.max_tokens < 1 or self.history_turns < 0:
            raise ValueError(
                "max_tokens must be positive, and history_turns not negative"
            )


class _Turn(NamedTuple):
    conv_id: int | None
    segment: int | None
    role: str
    marked: str
    is_carried: bool
    in_first_segment: bool
    in_last_segment: bool
    # Token offsets of this turn within its segment (start inclusive, end exclusive).
    start: int
    end: int


class _WindowSpan(NamedTuple):
    """A window being built: the system turn, unless already in ``turns``, followed by consecutive turns."""

    system: _Turn | None
    turns: list[_Turn]
    n_history: int

    def tokens_through(self, last_turn: _Turn) -> int:
        return (
            last_turn.end
            - self.turns[0].start
            + (self.system.end - self.system.start if self.system else 0)
        )


def _open_span(
    turn: _Turn, history: list[_Turn], system: _Turn | None, max_tokens: int
) -> _WindowSpan:
    """Start a span for ``turn``, including as much history as fits within ``max_tokens``."""
    for n_skipped in range(len(history) + 1):
        turns = [*history[n_skipped:], turn]
        span = _WindowSpan(
            system if system and system.start < turns[0].start else None,
            turns,
            len(turns) - 1,
        )
        if span.tokens_through(turn) <= max_tokens:
            break
    return span


def _split_into_spans(
    turns: Iterable[_Turn], max_tokens: int, history_turns: int
) -> Iterator[_WindowSpan]:
    span, system, history = None, None, []
    for turn in turns:
        if span and (span.tokens_through(turn) <= max_tokens or span.turns == [system]):
            span.turns.append(turn)
        elif not turn.is_carried:
            if span:
                yield span
            span = _open_span(turn, history, system, max_tokens)
        if system is None and turn.role == SYSTEM_ROLE:
            system = turn
        history = [*history, turn][-history_turns:] if history_turns else []
    if span:
        yield span


def _build_windows(
    turns: Iterable[_Turn], budget: Budget, n_start_tokens: int
) -> Iterator[tuple]:
    """Yield `WINDOW_SCHEMA` rows. The input turns must be grouped by segment and sorted."""
    opening, closing = ROLE_DELIMITERS[TARGET_ROLE]
    for segment_key, group in groupby(
        turns, key=lambda turn: (turn.conv_id, turn.segment)
    ):
        spans = _split_into_spans(
            group, budget.max_tokens - n_start_tokens, budget.history_turns
        )
        for window_idx, (span, next_span) in enumerate(pairwise(chain(spans, [None]))):
            window_turns = [span.system, *span.turns] if span.system else span.turns
            n_context = span.n_history + (span.system is not None)
            loss_spans, offset = [], len(WINDOW_START)
            for turn_idx, turn in enumerate(window_turns):
                if turn_idx >= n_context and turn.role == TARGET_ROLE:
                    loss_spans.append(
                        (
                            offset + len(opening),
                            offset + len(turn.marked) - len(closing),
                        )
                    )
                offset += len(turn.marked)
            text = WINDOW_START + "".join(turn.marked for turn in window_turns)
            n_tokens = n_start_tokens + span.tokens_through(window_turns[-1])
            boundary_flags = (
                window_turns[-1].in_first_segment and window_idx == 0,
                window_turns[-1].in_last_segment and next_span is None,
            )
            yield *segment_key, window_idx, text, n_tokens, n_context, loss_spans, n_tokens > budget.max_tokens, *boundary_flags


def _get_segment_metadata(turns: DataFrame) -> DataFrame:
    """Return boundary flags and the first system turn, if any, for each segment of a multi-segment conversation."""
    sort_key = struct(col("segment").isNull().alias("is_unnumbered"), "segment")
    is_system = (col("role") == SYSTEM_ROLE) & col("turn").isNotNull()
    conv_key = struct("conv_id").alias("owner")
    segments = turns.select(conv_key, "segment").distinct()
    bounds = (
        segments.groupBy("owner")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .filter("first != last")
    )
    system_turns = (
        turns.filter(is_system)
        .groupBy(conv_key)
        .agg(F.min(struct("turn", "text", "segment")).alias("system"))
    )
    return (
        segments.join(bounds.join(system_turns, "owner", "left"), "owner")
        .withColumns(
            {
                "in_first_segment": sort_key == col("first"),
                "in_last_segment": sort_key == col("last"),
            }
        )
        .withColumn(
            "system",
            expr("if(segment IS NULL OR segment > system.segment, system, NULL)"),
        )
        .select(
            "owner.conv_id",
            "segment",
            "in_first_segment",
            "in_last_segment",
            "system.turn",
            "system.text",
        )
    )


def _assign_segments(
    turns: DataFrame, history_turns: int, segment_turns: int
) -> DataFrame:
    """Add ``segment`` and its boundary flags, and copy context turns into later segments, flagged as ``is_carried``."""
    segmented = turns.withColumn(
        "segment", expr(f"(turn - pmod(turn, {segment_turns})) div {segment_turns}")
    )
    metadata = store(_get_segment_metadata(segmented))
    system_turns = (
        metadata.rows.filter("turn IS NOT NULL")
        .withColumn("role", lit(SYSTEM_ROLE))
        .select(segmented.columns)
    )
    history = segmented.filter(
        pmod("turn", lit(segment_turns)) >= segment_turns - history_turns
    )
    context = system_turns.union(
        history.withColumn("segment", col("segment") + 1)
    ).distinct()
    all_turns = segmented.withColumn("is_carried", lit(False)).union(
        context.withColumn("is_carried", lit(True))
    )

    join_key = struct("conv_id", "segment").alias("key")
    flag_cols = ["in_first_segment", "in_last_segment"]
    return (
        all_turns.select("*", join_key)
        .join(metadata.join_side.select(join_key, *flag_cols), "key", "left")
        .fillna(True, flag_cols)
    )


def format_windows(
    conversations: DataFrame,
    tokenizer_path: str,
    budget: Budget = Budget(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as windows matching `WINDOW_SCHEMA`.

    A conversation's windows are ordered by ``segment`` (nulls last) and ``window``, with ``is_first`` and ``is_last``
    flagging the boundaries. ``loss_spans`` holds the code point ranges of new assistant responses in ``text``, and the
    first ``n_context_turns`` turns are repeated context. Tokens are counted per turn, including delimiters, using the
    ``tokenizer.json`` file at ``tokenizer_path``.

    Turns are never truncated or dropped: a turn that does not fit alongside the system turn gets a window flagged
    ``over_budget``. A null text or role is treated as empty. Ties on turn number are broken by role and text, duplicate
    rows count as separate turns, and turns with a null number come last, in separate windows. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    definition = broadcast_definition(conversations.sparkSession, tokenizer_path)
    n_start_tokens = len(library_encoder(definition.value)(pa.array([WINDOW_START]))[0])

    def count_tokens(formatted_turns: pa.Array) -> Columns:
        return [library_encoder(definition.value)(formatted_turns).value_lengths()]

    def build_partition_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        windows = _build_windows(
            map(_Turn._make, iter_rows(batches, "marked")), budget, n_start_tokens
        )
        return (list(zip(*rows)) for rows in batched(windows, 256))

    id_cols = (col(name).cast("bigint") for name in ("conv_id", "turn"))
    turns = conversations.select(*id_cols, text_or_empty("role"), text_or_empty("text"))
    turns = _assign_segments(
        turns.toDF("conv_id", "turn", "role", "text"),
        budget.history_turns,
        segment_turns,
    )
    opening, closing = get_turn_delimiters(col("role"))
    turns = turns.withColumn("marked", concat(opening, escape(col("text")), closing))
    turns = with_computed_columns(turns, col("marked"), count_tokens, "n_tokens bigint")

    window_spec = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    turns = turns.withColumn(
        "end",
        F.sum("n_tokens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    turns = turns.withColumn("start", col("end") - col("n_tokens")).select(
        *_Turn._fields
    )
    return map_partitions(
        turns.sortWithinPartitions("conv_id", "segment", "end"),
        build_partition_windows,
        WINDOW_SCHEMA,
    )
