"""Tests for tokenization, term frequencies, class assignment and class list validation."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.comparison import assert_rows
from tests.helpers import create_corpus_df, create_documents_df
from wordodds.classes import NEWS_CLASSES, normalize_classes
from wordodds.operators.documents import assign_classes, term_frequencies

TOKENS = {
    "Profit profit": ["Profit", "profit"],
    "U.S. don't e-mail": ["US", "dont", "email"],
    "$1,234.50 a_b": ["123450", "a_b"],
    "café über niño": ["caf", "ber", "nio"],
    "中文 --- !!!": [],
    "a\tb\nc\rd\fe\x0bf": ["a", "b", "c", "d", "e", "f"],
    "a\xa0b\x85c\x1fd\x00e": ["abcde"],
    " a  a ": ["a", "a"],
    "": [],
    None: [],
}


def test_tokenizer_strips_punctuation_and_splits_only_on_ascii_whitespace(spark):
    documents = create_documents_df(
        spark, [(i, "", body) for i, body in enumerate(TOKENS)]
    )
    assert_rows(documents.select("doc_id", "tokens"), enumerate(TOKENS.values()))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from("ab_ .\t\r\x0b") | st.characters(codec="utf-8")),
        min_size=30,
        max_size=60,
    )
)
def test_tokens_and_frequencies_match_reference_for_arbitrary_text(spark, bodies):
    documents = create_documents_df(
        spark, [(i, "", body) for i, body in enumerate(bodies)]
    ).drop("labels")
    expected = dict(enumerate(map(brute_force.tokens, bodies)))
    assert_rows(documents, expected.items())
    frequencies = [
        (i, token, tf)
        for i, tokens in expected.items()
        for token, tf in Counter(tokens).items()
    ]
    assert_rows(term_frequencies(documents), frequencies)


def test_classes_are_matched_as_substrings(spark):
    labels = ["C15,CCAT", "CCAT,MCAT", "CCAT,CCAT", "TOMCAT", "ccat", "", None]
    corpus = create_corpus_df(
        spark, [(i, text, "GCAT") for i, text in enumerate(labels)]
    )
    expected = [
        (0, "CCAT", 1),
        (1, "CCAT", 2),
        (1, "MCAT", 2),
        (2, "CCAT", 1),
        (3, "MCAT", 1),
    ]
    assert_rows(assign_classes(corpus, NEWS_CLASSES), expected)


def test_class_lists_are_sorted_in_byte_order():
    assert normalize_classes(["é", "b", "C", "a"]) == ("C", "a", "b", "é")


@pytest.mark.parametrize(
    "names", [[], [""], ["a b"], ["a\tb"], ["toxic", "nontoxic"], ["same", "same"]]
)
def test_invalid_class_lists_are_rejected(names):
    with pytest.raises(ValueError, match="class"):
        normalize_classes(names)
