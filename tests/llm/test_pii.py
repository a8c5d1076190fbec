"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.inputs import read_rows
from wordodds.llm import pii, queries
from wordodds.llm.pii.detection import MIN_PROBABILITY, detect_spans
from wordodds.llm.pii.labelers import (
    LABELERS,
    find_candidates,
    build_feature_matrix,
    build_vote_matrix,
)
from wordodds.llm.pii.learning import estimate_reliabilities, train_classifier
from wordodds.storage.local import create_local_dataframe

SCHEMA = "doc_id bigint, text string"
REDACTIONS = {
    "😀 write to a.b@mail.example.com.\nor 10.2.3.4": "😀 write to [EMAIL].\nor [IP]",
    "pay 4111 1111 1111 1111 or call +1 (555) 555-0100": "pay [CARD] or call [PHONE]",
    "both +4222222222222 at once": "both [PHONE] at once",
    "please call (555) 555-0100 today": "please call [LOCAL_PHONE] today",
    "into account 12345678901234": "into account [ACCOUNT_NUMBER]",
    "her ssn is 123-45-6789": "her ssn is [NATIONAL_ID]",
    "to DE89 3704 0044 0532 0130 00 by friday": "to [IBAN] by friday",
    "ask jo [at] example [dot] org": "ask [SPELLED_EMAIL]",
    "from 2001:db8::8a2e:370:7334 again": "from [IPV6] again",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "my password: opensesame": "my password: [SECRET]",
    "born on 1990-02-03": "born on [BIRTH_DATE]",
    "who lives at 12 Maple Street now": "who lives at [ADDRESS] now",
    "and Mary Smith said so to Dr. Quux": "and [NAME] said so to [NAME]",
}
NON_PII_TEXTS = [
    "Licensed under the GNU General Public License, version 3.",
    "see commit 0123456789abcdef0123456789abcdef01234567 of 2020-01-02",
    "order 1234567890123456 has 999.1.2.3 parts at 12:30",
    "we counted 4111111111111112 grains",
    "The Quick Fox met the United Nations. Mark Down the date.",
]


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(int(digit) * 2) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def reference_base_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return pii.learn_span_classifier(
        create_local_dataframe(
            spark, enumerate([*REDACTIONS, *NON_PII_TEXTS, None, ""]), SCHEMA
        )
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- (_\n1é٣", "a@b.c", "1.2.", "255", "256", "0000", "4222222222222"]
        ),
        max_size=14,
    )
)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    actual = [
        (span.kind.name, span.start, span.end)
        for span in find_candidates(pa.array(["x\n1", text]))
        if span.is_base
    ]
    assert sorted(actual) == sorted(reference_base_spans(text))


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "1 ", "a@", "+1 ", "-", "Aa ", "a.", "a [at] ", "1:", "AB12"],
)
def test_long_repetitive_texts_take_linear_time(classifier, unit):
    text = unit * 40_000 + " | x@y.z"
    [spans] = detect_spans(pa.array([text]), classifier, MIN_PROBABILITY)
    assert spans[0][:3] == ("email", len(text) - 5, len(text))


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    assert np.allclose(
        estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True)),
        true_reliabilities,
        atol=0.02,
    )


def test_classifier_detects_held_out_names_when_all_labelers_abstain():
    given_names = "Mary John Anna Paul Emma Hans".split()
    family_names = "Lee Doe Smith".split()
    known_names = [
        f"{given} {family}" for given in given_names for family in family_names
    ]
    texts = [f"our nurse {name} arrived" for name in known_names] + [
        f"we toured Old {c}ville today" for c in "ABCDEFGHIJKL"
    ]
    spans = find_candidates(pa.array(texts))
    model = train_classifier(
        build_vote_matrix(spans),
        build_feature_matrix(spans),
        np.full(len(LABELERS), 0.85),
    )
    held_out = pa.array(["our nurse Zia Quux arrived", "we toured Zia Quux today"])
    assert not build_vote_matrix(find_candidates(held_out)).any()
    assert [
        len(detected) for detected in detect_spans(held_out, model, MIN_PROBABILITY)
    ] == [1, 0]


def test_redact_replaces_pii_and_preserves_other_text(spark, classifier):
    long_text = "nothing here\n" * 200_000
    unchanged_cases = [(text, text) for text in (*NON_PII_TEXTS, None, None, "")]
    cases = [
        *REDACTIONS.items(),
        *unchanged_cases,
        (long_text + "a@b.c", long_text + "[EMAIL]"),
    ]
    docs = create_local_dataframe(
        spark, [(None, text, "own") for text, _ in cases], f"{SCHEMA}, redacted string"
    )
    assert [tuple(row) for row in pii.redact(docs, classifier).collect()] == [
        (None, text, "own") for _, text in cases
    ]


def test_overwrites_existing_spans_column(spark, classifier):
    docs = create_local_dataframe(
        spark, [("é a@b.c", 1), (None, 2)], "text string, spans int"
    )
    actual = pii.find_personal_data(docs, classifier).collect()
    assert [[span[:4] for span in row.spans] for row in actual] == [
        [("email", 2, 7, True)],
        [],
    ]


def test_max_training_spans_does_not_affect_reliabilities(spark, classifier):
    docs = create_local_dataframe(
        spark, enumerate([*REDACTIONS, *NON_PII_TEXTS] * 3), SCHEMA
    )
    assert np.array_equal(
        pii.learn_span_classifier(docs, max_training_spans=4).reliabilities,
        classifier.reliabilities,
    )


def test_job_reports_all_base_spans_and_extra_spans_only_for_texts_with_digits(
    spark, medium_tables
):
    texts = dict(read_rows(medium_tables, "documents", "doc_id", "text"))
    actual = queries.locate_personal_data(spark, medium_tables).collect()
    assert len(actual) == len(texts) and any("secret" in row.spans for row in actual)
    for row in actual:
        spans = reference_base_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert row.spans == serialized or re.search("[0-9]", texts[row.doc_id])
