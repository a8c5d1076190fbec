"""Check iterative fitting and feature hashing jobs against pure Python references and held-out accuracy."""

import math
import random
import zlib
from collections import Counter
from statistics import fmean

import pytest

from tests import brute_force
from tests.brute_force import ReferenceModel, read_documents
from tests.comparison import assert_rows
from tests.helpers import create_documents_df, executed_plans, settings
from wordodds import NEWS_CLASSES
from wordodds.operators.calibration import fit_temperature
from wordodds.operators.lookup import BROADCAST_LIMIT_SETTING
from wordodds.operators.model import NotConvergedError
from wordodds.operators.soft_labels import cluster_unlabelled_documents
from wordodds.queries import evaluation, selection
from wordodds.queries.inputs import Inputs


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def read_corpora(tables: str) -> list[list[brute_force.TokenizedDocument]]:
    return [read_documents(tables, name) for name in ("train_lines", "test_lines")]


def test_leave_one_out_matches_retraining_without_each_document(spark, odd_tables):
    train_docs = read_documents(odd_tables, "train_lines")
    models = (
        ReferenceModel([doc for doc in train_docs if doc is not held_out])
        for held_out in train_docs
    )
    expected = [
        row
        for model, held_out in zip(models, train_docs)
        for row in model.marked([held_out])
    ]
    assert_rows(selection.leave_one_out_predictions(spark, odd_tables), expected)


def test_fitted_temperature_minimizes_log_loss(spark, tables):
    train_docs, test_docs = read_corpora(tables)
    model = ReferenceModel(train_docs)
    docs_with_gold = [
        (doc, [i for i, name in enumerate(NEWS_CLASSES) if name in doc.labels])
        for doc in test_docs
        if doc.tokens
    ]
    scored = [
        (model.scores(doc), gold[0]) for doc, gold in docs_with_gold if len(gold) == 1
    ]
    score_diffs = [
        [score - scores[gold] for score in scores] for scores, gold in scored
    ]

    def log_loss(t):
        return fmean(
            max(diffs) / t
            + math.log(sum(math.exp((d - max(diffs)) / t) for d in diffs))
            for diffs in score_diffs
        )

    def is_loss_decreasing(t):
        return (
            sum(
                math.sumprod(brute_force.softmax([d / t for d in diffs]), diffs)
                for diffs in score_diffs
            )
            > 0
        )

    low, high = 1.0, 1000.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if is_loss_decreasing(mid) else (low, mid)
    assert_rows(
        evaluation.fit_score_temperature(spark, tables),
        [(len(score_diffs), low, log_loss(1), log_loss(low))],
    )


@pytest.mark.parametrize(
    ("labels", "temperature"), [("CCAT", 1.0), ("MCAT", 1000.0), ("CCAT,MCAT", None)]
)
def test_fitted_temperature_when_predictions_are_all_correct_or_all_wrong(
    spark, news_model, labels, temperature
):
    fit = fit_temperature(
        create_documents_df(spark, [(1, labels, "profit " * 2000)]), news_model
    ).first()
    assert fit.temperature == temperature
    assert (
        fit.loss_after is None
        if temperature is None
        else fit.loss_after <= fit.loss_before < math.inf
    )


def test_clustering_raises_if_not_converged(spark, medium_tables):
    with pytest.raises(NotConvergedError):
        cluster_unlabelled_documents(
            Inputs(spark, medium_tables).training(), NEWS_CLASSES, max_iterations=1
        )


def test_clustering_recovers_synthetic_topics(spark):
    rng = random.Random(0)

    def generate_body(topic: int) -> str:
        return " ".join(
            f"{rng.choice(['common', f'topic{topic}'])}_{rng.randrange(60)}"
            for _ in range(30)
        )

    unlabelled = [
        (i, rng.choice(["", "MISC", None]), generate_body(i % 3)) for i in range(300)
    ]
    ignored = [(300, "CCAT", generate_body(0)), (301, "MISC", "???")]
    rows = cluster_unlabelled_documents(
        create_documents_df(spark, unlabelled + ignored), NEWS_CLASSES
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(300))
    sizes = Counter(row.cluster for row in rows)
    assert all(
        row.cluster_docs == sizes[row.cluster] and 1 / 6 <= row.probability <= 1
        for row in rows
    )
    assert (
        fmean(
            all(token.startswith(f"topic{row.doc_id % 3}") for token in row.top_tokens)
            for row in rows
        )
        > 0.95
    )


@pytest.mark.parametrize("classless", [[], [(2, "", "alone")]])
def test_clustering_handles_zero_or_one_unlabelled_document(spark, classless):
    clusters = cluster_unlabelled_documents(
        create_documents_df(spark, [(1, "CCAT", "profit"), *classless]), NEWS_CLASSES
    )
    assert clusters.count() == len(classless)


def test_clustering_broadcasts_only_frequent_tokens_and_finds_the_same_clusters(spark):
    rng = random.Random(0)
    bodies = (
        " ".join(f"topic{i % 2}_{int(rng.paretovariate(0.5))}" for _ in range(20))
        for i in range(100)
    )
    documents = create_documents_df(
        spark, [(i, "", body) for i, body in enumerate(bodies)]
    )
    expected = cluster_unlabelled_documents(documents, NEWS_CLASSES, n_clusters=2)
    # The full count and probability tables fit within this broadcast limit, but exceed the per-iteration budget.
    with settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}), executed_plans(
        spark
    ) as plans:
        actual = cluster_unlabelled_documents(documents, NEWS_CLASSES, n_clusters=2)
    assert_rows(actual, expected)
    joins = {
        node.partition("#")[0]
        for plan in plans
        for node in plan.splitlines()
        if "Join" in node
    }
    assert joins == {
        "BroadcastHashJoin [token",
        "SortMergeJoin [token",
        "SortMergeJoin [doc_id",
    }
