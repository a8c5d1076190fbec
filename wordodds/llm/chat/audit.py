"""Audit formatted windows to verify that they cover every turn exactly once and have the correct loss mask."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lower

from wordodds.llm.chat.template import parse_window, unescape
from wordodds.llm.support.tasks import Columns, iter_rows, map_partitions, slice_batches

_AUDIT_SCHEMA = (
    "audit struct<n_turns: bigint, turns_sha256: binary, loss_chars: bigint, loss_sha256: binary, "
    "formatted_chars: bigint, n_windows: bigint>"
)
_AUDIT_RECORD_SCHEMA = (
    "conv_id bigint, segment bigint, window int, text string, n_context_turns int, "
    f"loss_spans array<struct<start: int, end: int>>, is_first boolean, is_last boolean, {_AUDIT_SCHEMA}"
)


class _AuditRecord(NamedTuple):
    """Either a single window or the completed ``audit`` of an entire conversation."""

    conv_id: int | None
    segment: int | None = None
    window: int | None = None
    text: str = ""
    n_context_turns: int | None = None
    loss_spans: list[dict[str, int]] | None = None
    is_first: bool = True
    is_last: bool = True
    audit: dict | None = None


def _compute_audit(windows: Iterable[_AuditRecord]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for turn in islice(parse_window(window.text), window.n_context_turns, None):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            counts["n_turns"] += 1
        for span in window.loss_spans:
            target = unescape(window.text[span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window.text)
        counts["n_windows"] += 1
    return counts | {
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
    }


def _is_complete_conversation(windows: list[_AuditRecord]) -> bool:
    return (
        windows[0].is_first
        and windows[-1].is_last
        and all(record.window == i for i, record in enumerate(windows))
    )


def _audit_complete_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Replace a conversation's windows with its audit if they are complete and ordered within one batch slice."""
    for batch in slice_batches(batches, "text"):
        windows = (_AuditRecord(*row) for row in iter_rows([batch], "text"))
        records = []
        for (conv_id, _), group in groupby(
            windows, key=lambda window: (window.conv_id, window.segment)
        ):
            group = list(group)
            records += (
                [_AuditRecord(conv_id, audit=_compute_audit(group))]
                if _is_complete_conversation(group)
                else group
            )
        yield list(zip(*records))


def _finalize_audits(
    records: Iterable[_AuditRecord],
) -> Iterator[tuple[int | None, dict]]:
    for (conv_id, is_audited), group in groupby(
        records, key=lambda record: (record.conv_id, bool(record.audit))
    ):
        for audit in (
            (record.audit for record in group)
            if is_audited
            else [_compute_audit(group)]
        ):
            yield conv_id, audit


def _audit_remaining_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    audits = _finalize_audits(map(_AuditRecord._make, iter_rows(batches, "text")))
    return (list(zip(*rows)) for rows in batched(audits, 4096))


def audit_windows(windows: DataFrame) -> DataFrame:
    """Return one audit row per conversation, using only the output of `format_windows`, in any row order.

    ``n_turns`` and ``turns_sha256`` cover the role and text of every non-context turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask. ``formatted_chars`` and
    ``n_windows`` cover the full output, including context.

    Conversations with contiguous windows are audited map-side, without shuffling their text. Hashing is
    order-dependent, so each remaining conversation is streamed through a single task, one batch slice at a time.
    """
    records = map_partitions(
        windows.select(*_AuditRecord._fields[:-1]),
        _audit_complete_conversations,
        _AUDIT_RECORD_SCHEMA,
    )
    sorted_records = records.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("segment"), "window"
    )
    audits = map_partitions(
        sorted_records,
        _audit_remaining_conversations,
        f"conv_id bigint, {_AUDIT_SCHEMA}",
    ).select("conv_id", "audit.*")
    return audits.withColumns(
        {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    )
