"""Check training and scoring against hand-computed values and model invariants."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import expr, lit

from tests import samples
from tests.comparison import assert_rows
from tests.helpers import snapshot_model, create_documents_df
from wordodds import NEWS_CLASSES, UnusableModelError, accuracy, classify, score, train
from wordodds.functions.scores import accuracy_report, softmax
from wordodds.operators.model import likelihood_table
from wordodds.operators.scoring import token_log_likelihoods
from wordodds.queries import classification
from wordodds.storage.local import create_local_dataframe


def test_statistics_include_documents_without_classes_or_tokens(news_model):
    statistics = news_model.statistics
    assert (statistics.n_docs, statistics.vocab_size) == (7, 9)
    assert (statistics.class_docs, statistics.class_tokens) == (
        [3, 1, 1, 3],
        [6, 2, 2, 5],
    )
    assert [
        math.exp(log_prior) * 32 for log_prior in statistics.log_priors()
    ] == pytest.approx([13, 5, 5, 13])


def test_term_counts(news_model):
    expected = {
        "CCAT": {"profit": 2, "rose": 1, "up": 1, "Profit": 1, "stocks": 1},
        "ECAT": {"rates": 1, "rose": 1},
        "GCAT": {"US": 1, "vote": 1},
        "MCAT": {"stocks": 2, "up": 2, "Profit": 1},
    }
    assert_rows(
        news_model.term_counts(),
        [(name, *count) for name in expected for count in expected[name].items()],
    )


def test_scores(spark, news_model):
    scores = {
        row.doc_id: row.scores
        for row in score(create_documents_df(spark, samples.TEST), news_model).collect()
    }
    assert scores == {
        doc_id: pytest.approx(expected, abs=1e-6)
        for doc_id, expected in samples.SCORES.items()
    }


def test_predictions_and_accuracy(spark, news_model):
    predictions = classify(create_documents_df(spark, samples.TEST), news_model)
    assert_rows(predictions.select("doc_id", "prediction"), samples.PREDICTIONS.items())
    assert_rows(accuracy(predictions), [(6, 3, 0.5)])


def test_token_log_likelihoods_plus_log_prior_equal_scores(spark, news_model):
    per_token = token_log_likelihoods(
        create_documents_df(spark, samples.TEST), news_model
    )
    log_priors = dict(zip(NEWS_CLASSES, news_model.statistics.log_priors()))
    sums = per_token.groupBy("doc_id", "class").agg(expr("sum(tf * loglik)")).collect()
    assert len(sums) == 24
    for doc_id, name, total in sums:
        assert total + log_priors[name] == pytest.approx(
            samples.SCORES[doc_id][NEWS_CLASSES.index(name)], abs=1e-6
        )


def test_likelihoods_sum_to_one_over_the_vocabulary(news_model):
    sums = (
        likelihood_table(news_model)
        .filter("token <> ''")
        .groupBy("class")
        .agg(expr("sum(exp(loglik))"))
    )
    assert_rows(sums, [(name, 1.0) for name in NEWS_CLASSES])


def test_likelihoods_match_mllib_with_same_smoothing(spark, news_model):
    documents = create_documents_df(spark, samples.TRAINING).collect()
    vocabulary = sorted({token for document in documents for token in document.tokens})
    examples = [
        (
            float(class_index),
            Vectors.dense([document.tokens.count(token) for token in vocabulary]),
        )
        for document in documents
        for class_index, name in enumerate(NEWS_CLASSES)
        if name in document.labels
    ]
    mllib_model = NaiveBayes(smoothing=1 / len(vocabulary)).fit(
        spark.createDataFrame(examples, ["label", "features"])
    )
    actual = [
        row.loglik
        for row in sorted(likelihood_table(news_model).filter("token <> ''").collect())
    ]
    np.testing.assert_allclose(actual, mllib_model.theta.toArray().ravel())


def test_results_are_invariant_to_row_order_word_order_and_test_labels(
    spark, news_model
):
    rng = random.Random(0)

    def reorder(rows):
        return [
            (doc_id, labels, " ".join(reversed(body.split())))
            for doc_id, labels, body in rng.sample(rows, 7)
        ]

    model = train(create_documents_df(spark, reorder(samples.TRAINING)).repartition(3))
    assert snapshot_model(model) == snapshot_model(news_model)
    relabelled = create_documents_df(spark, reorder(samples.TEST)).withColumn(
        "labels", lit("ECAT")
    )
    expected = classify(create_documents_df(spark, samples.TEST), news_model)
    assert_rows(classify(relabelled, model).drop("labels"), expected.drop("labels"))


@pytest.mark.parametrize("classes", [["it's", "a.b", "{i}\\", "${x}"], ["only"]])
def test_supports_arbitrary_class_names_and_number_of_classes(spark, classes):
    documents = create_documents_df(
        spark, [(i, name, f"word{i}") for i, name in enumerate(classes)]
    )
    assert_rows(
        classify(documents, train(documents, classes)).select("doc_id", "prediction"),
        enumerate(classes),
    )


@pytest.mark.parametrize("rows", [[], [(1, "CCAT", "!!!")]])
def test_training_without_tokens_fails(spark, rows):
    with pytest.raises(UnusableModelError):
        train(create_documents_df(spark, rows))


def test_scoring_without_ids_fails(spark, news_model):
    with pytest.raises(ValueError, match="doc_id"):
        classify(create_documents_df(spark, samples.TEST).drop("doc_id"), news_model)


def test_softmax_is_numerically_stable_for_very_low_scores(spark):
    scores = create_local_dataframe(
        spark, [([-1e7, -1e7 + math.log(3), -2e7],)], "scores array<double>"
    )
    assert scores.select(softmax("scores")).first()[0] == pytest.approx(
        [0.25, 0.75, 0.0]
    )


def test_accuracy_report_uses_shortest_round_trip_decimal(spark):
    pairs = [
        (correct, total) for total in range(1, 200) for correct in range(total + 1)
    ] + [(1, 3 * 10**11)]
    reports = create_local_dataframe(
        spark, [*pairs, (0, 0)], "c bigint, t bigint"
    ).select(accuracy_report("c", "t"))
    expected = [
        (
            f"Percent correct: {c}/{t} = {np.format_float_positional(c / t * 100, trim='0')}%",
        )
        for c, t in pairs
    ]
    assert_rows(reports, [*expected, (None,)])


def test_known_accuracies_on_the_documents_table(spark, medium_tables):
    results = classification.evaluate_label_tasks(spark, medium_tables).drop("accuracy")
    expected = [
        ("lang", 200, 200, 116),
        ("multi", 200, 74, 37),
        ("quality", 76, 68, 63),
        ("toxic", 76, 66, 65),
    ]
    assert_rows(results, expected)
