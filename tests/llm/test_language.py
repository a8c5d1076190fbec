"""Tests for language identification against a reference implementation and on held-out documents."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_rows
from tests.llm.inputs import read_rows
from wordodds.llm import language, queries
from wordodds.storage.local import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string"
TRAINING = [
    (
        1,
        "the weather is fine and the children are playing in the garden with their friends",
        "en",
    ),
    (
        2,
        "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten",
        "de",
    ),
    (3, "погода хорошая и дети играют в саду со своими друзьями", "ru"),
    (4, "a text without a language", None),
    (5, None, "fr"),
    (6, "12345 !!!", "es"),
]


@pytest.fixture(scope="module")
def prototypes(spark):
    return language.learn_prototypes(create_local_dataframe(spark, TRAINING, SCHEMA))


def reference_profile(text: str, space: language.RandomIndexingSpace) -> np.ndarray:
    def letter_vector(letter: str) -> np.ndarray:
        return 1 - 2.0 * np.random.default_rng([space.seed, ord(letter)]).integers(
            0, 2, space.dimensions, np.uint8
        )

    letters = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    profile = np.zeros(space.dimensions)
    for (a, b, c), count in Counter(zip(letters, letters[1:], letters[2:])).items():
        profile += (
            round(8 * count**0.5)
            * np.roll(letter_vector(a), 2)
            * np.roll(letter_vector(b), 1)
            * letter_vector(c)
        )
    return profile


def test_profiles_match_reference_implementation():
    texts = ["", "?", "a", "  Two words, two WORDS. ", "", "42", "Ünï 世界 x", "end"]
    space = language.RandomIndexingSpace(dimensions=100, seed=3)
    assert np.array_equal(
        space.profiles(pa.array(texts)),
        [reference_profile(text, space) for text in texts],
    )


def test_prototype_equals_training_text_profile(prototypes):
    assert prototypes.languages == ("de", "en", "ru")
    assert np.array_equal(
        prototypes.vectors[1], reference_profile(TRAINING[0][1], prototypes.space)
    )


def test_predict_language_handles_edge_cases(spark, prototypes):
    mostly_german_text = (
        "the children " * 50 + "die Kinder spielen mit ihren Freunden " * 30_000
    )
    texts = [
        None,
        "",
        "123 ... \u0301",
        "THEIR GARDEN",
        "THEIR GARDEN",
        "дети играют",
        mostly_german_text,
    ]
    docs = create_local_dataframe(
        spark,
        [(None, text, "old") for text in texts],
        "doc_id bigint, text string, score string",
    )
    predictions = (
        language.predict_language(docs, prototypes)
        .select("lang_pred", "score")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "ru",
        "de",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and all(
        0.2 < row.score <= 1 for row in predictions[3:]
    )


def test_tie_resolves_to_first_language(prototypes):
    tied_prototypes = language.LanguagePrototypes(
        prototypes.space, ("aa", "bb"), prototypes.vectors[[1, 1]]
    )
    assert next(tied_prototypes.nearest(pa.array(["the garden"])))[0] == "aa"


def test_filter_drops_unidentified_documents_and_fills_null_labels(spark, prototypes):
    rows = [
        (1, "in the garden", None),
        (2, "in the garden", "de"),
        (3, "1 2 3", "en"),
        (4, None, "en"),
    ]
    docs = create_local_dataframe(
        spark,
        [
            *rows,
            (5, "天気が良くて子供たちは庭で遊んでいます", "en"),
            (6, "Quiz.", "en"),
        ],
        SCHEMA,
    )
    docs = docs.withColumn("score", lit("own"))
    expected = [
        (1, "in the garden", "en", "own"),
        (2, "in the garden", "de", "own"),
        (6, "Quiz.", "en", "own"),
    ]
    assert_rows(language.filter_identified_documents(docs, prototypes), expected)


def test_empty_prototypes_predict_undetermined_and_keep_documents_with_words(spark):
    empty_prototypes = language.learn_prototypes(
        create_local_dataframe(spark, [], SCHEMA)
    )
    docs = create_local_dataframe(
        spark, [(1, "some words", None), (2, "", None)], SCHEMA
    )
    assert_rows(
        language.predict_language(docs, empty_prototypes).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows(
        language.filter_identified_documents(docs, empty_prototypes),
        [(1, "some words", None)],
    )


def test_identifies_held_out_documents(spark, medium_tables):
    true_langs = dict(read_rows(medium_tables, "documents", "doc_id", "lang"))
    predictions = queries.identify_languages(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in true_langs
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
