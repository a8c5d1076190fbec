"""Candidate spans and the labeling functions that vote on them: +1 for PII, -1 for non-PII, 0 to abstain."""

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordodds.llm.pii import gazetteers
from wordodds.llm.pii.kinds import (
    BASE_KINDS,
    CLASSIFIER_KINDS,
    CANDIDATE_LINE_PATTERN,
    PiiKind,
)
from wordodds.llm.support.arrays import lengths_to_offsets

NUM_FEATURE_BUCKETS = 1 << 16
FEATURES_PER_SPAN = 6

_WORD = re.compile(r"[^\W_]+")
_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 3


@dataclass(frozen=True, slots=True)
class Candidate:
    """A candidate span of the text at ``row``, with its lowercased words and context. Offsets are in code points."""

    row: int
    start: int
    kind: PiiKind
    is_base: bool
    value: str
    words: list[str]
    words_before: list[str]
    words_after: list[str]
    opens_sentence: bool

    @property
    def end(self) -> int:
        """The exclusive end offset of the span."""
        return self.start + len(self.value)


def _find_line_candidates(line: str, row: int, line_start: int) -> Iterator[Candidate]:
    for kind_index, kind in enumerate(BASE_KINDS + CLASSIFIER_KINDS):
        for start, end in kind.find(line):
            left_context = line[max(start - _CONTEXT_CHARACTERS, 0) : start]
            value = line[start:end]
            yield Candidate(
                row=row,
                start=line_start + start,
                kind=kind,
                is_base=kind_index < len(BASE_KINDS),
                value=value,
                words=_WORD.findall(value.lower()),
                words_before=_WORD.findall(left_context.lower())[-_CONTEXT_WORDS:],
                words_after=_WORD.findall(
                    line[end : end + _CONTEXT_CHARACTERS].lower()
                )[:1],
                opens_sentence=left_context.rstrip()[-1:] in ("", ".", "!", "?"),
            )


def find_candidates(texts: pa.Array) -> list[Candidate]:
    """Scan each text in full and return all candidate spans in row order."""
    lines_by_row = pc.split_pattern(texts, "\n")
    lines = lines_by_row.flatten()
    line_counts = lines_by_row.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(texts)), line_counts)
    starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    starts = starts[:-1] - starts[lengths_to_offsets(line_counts)][rows]
    match_indices = np.flatnonzero(
        pc.match_substring_regex(lines, CANDIDATE_LINE_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    matched_lines = zip(
        lines.take(match_indices).to_pylist(),
        rows[match_indices].tolist(),
        starts[match_indices].tolist(),
    )
    return [
        candidate
        for matched_line in matched_lines
        for candidate in _find_line_candidates(*matched_line)
    ]


def usual_layout(span: Candidate) -> int:
    """Regex: vote +1 if the span matches the standard format for its kind."""
    return int(
        span.kind.usual_layout is not None
        and re.fullmatch(span.kind.usual_layout, span.value) is not None
    )


def validity(span: Candidate) -> int:
    """Regex: vote +1 if the match passes its kind's checksum or range check, and -1 if it fails."""
    if span.kind.is_valid is None:
        return 0
    return 1 if span.kind.is_valid(span.value) else -1


def known_beginning(span: Candidate) -> int:
    """Gazetteer: vote +1 if the span starts with a given name, card issuer prefix, country code or API key prefix."""
    return int(span.value.lower().startswith(span.kind.beginnings))


def known_ending(span: Candidate) -> int:
    """Gazetteer: vote +1 if the span ends with a family name, street suffix or top-level domain."""
    return int(not span.kind.last_words.isdisjoint(span.words[-1:]))


def public_name(span: Candidate) -> int:
    """Gazetteer: vote -1 if a candidate name refers to a place, organization or document."""
    return -int(
        span.kind.name == "name"
        and not gazetteers.PUBLIC_NAME_WORDS.isdisjoint(span.words)
    )


def personal_context(span: Candidate) -> int:
    """Context: vote +1 if a nearby word is a cue for this kind of PII."""
    kind = span.kind
    return int(
        not (
            kind.cues_before.isdisjoint(span.words_before)
            and kind.cues_after.isdisjoint(span.words_after)
        )
    )


def harmless_context(span: Candidate) -> int:
    """Context: vote -1 if either of the two preceding words indicates non-PII, such as a version or order number."""
    return -int(not gazetteers.NON_PII_CUES.isdisjoint(span.words_before[-2:]))


def sentence_start(span: Candidate) -> int:
    """Context: vote -1 if a candidate name without a title starts a sentence, which may explain its capitalization."""
    return -int(
        span.kind.name == "name" and span.opens_sentence and not usual_layout(span)
    )


LABELERS: tuple[Callable[[Candidate], int], ...] = (
    usual_layout,
    validity,
    known_beginning,
    known_ending,
    public_name,
    personal_context,
    harmless_context,
    sentence_start,
)


def build_vote_matrix(spans: Sequence[Candidate]) -> np.ndarray:
    """Return a vote matrix with one row per span and one column per labeling function."""
    return np.array(
        [[labeler(span) for labeler in LABELERS] for span in spans], np.int8
    ).reshape(-1, len(LABELERS))


def _word_shape(value: str) -> str:
    for pattern, symbol in ((r"[^\W\d_]+", "a"), (r"\d+", "0")):
        value = re.sub(pattern, symbol, value)
    return value


def _extract_features(span: Candidate) -> list[int]:
    features = (
        "",
        _word_shape(span.value),
        span.words[:1],
        span.words[-1:],
        span.words_before[-1:],
        span.words_after,
    )
    feature_keys = (
        f"{span.kind.name} {index} {''.join(feature)}"
        for index, feature in enumerate(features)
    )
    return [zlib.crc32(key.encode()) % NUM_FEATURE_BUCKETS for key in feature_keys]


def build_feature_matrix(spans: Sequence[Candidate]) -> np.ndarray:
    """Return one row of hashed feature indices per span: kind, shape, first and last word, previous and next word."""
    return np.array([_extract_features(span) for span in spans], np.int32).reshape(
        -1, FEATURES_PER_SPAN
    )
