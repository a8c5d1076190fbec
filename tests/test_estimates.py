"""Check that each approximate query matches the exact result within its stated error bound."""

import math
from collections import defaultdict
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pytest

from tests.brute_force import ReferenceModel, read_documents
from tests.comparison import assert_rows
from tests.helpers import create_documents_df
from wordodds import NEWS_CLASSES
from wordodds.operators import sketches
from wordodds.queries import estimates, evaluation
from wordodds.queries.inputs import Inputs


@pytest.fixture(scope="module", params=["large_tables", "odd_tables"])
def exact(request) -> SimpleNamespace:
    """Compute exact reference results. Only the large tables have more distinct tokens than the sketches can hold."""
    tables = request.getfixturevalue(request.param)
    model = ReferenceModel(read_documents(tables, "train_lines"))
    test_docs = [
        document for document in read_documents(tables, "test_lines") if document.tokens
    ]
    return SimpleNamespace(
        tables=tables, model=model, test=test_docs, marked=model.marked(test_docs)
    )


def test_approx_vocabulary_size(spark, exact):
    rows = {
        row.scope: row
        for row in estimates.approx_vocabulary_size(spark, exact.tables).collect()
    }
    vocabularies = {"ALL": exact.model.vocabulary, **exact.model.counts}
    assert {scope: row.vocab_estimate for scope, row in rows.items()} == {
        scope: pytest.approx(len(vocabulary), rel=0.05)
        for scope, vocabulary in vocabularies.items()
    }
    assert {
        name: rows[name].n_tokens for name in NEWS_CLASSES
    } == exact.model.class_tokens


def test_vocabulary_estimate_depends_only_on_distinct_tokens(spark, medium_tables):
    documents = Inputs(spark, medium_tables).training()
    baseline = sketches.estimate_vocabulary(
        documents.coalesce(1), NEWS_CLASSES, log2_entries=8
    )
    with_duplicates = sketches.estimate_vocabulary(
        documents.union(documents), NEWS_CLASSES, log2_entries=8
    )
    assert_rows(
        with_duplicates, baseline.selectExpr("scope", "2 * n_tokens", "vocab_estimate")
    )


def test_vocabulary_estimate_is_zero_for_empty_corpus(spark):
    sizes = sketches.estimate_vocabulary(create_documents_df(spark, []), NEWS_CLASSES)
    assert_rows(sizes, [(scope, 0, 0) for scope in ("ALL", *NEWS_CLASSES)])


def test_approx_frequent_tokens(spark, exact):
    rows = estimates.approx_frequent_tokens(spark, exact.tables).collect()
    for name, counts in exact.model.counts.items():
        total = counts.total()
        reported = {row.token: row for row in rows if row["class"] == name}
        assert reported.keys() >= {
            token for token, n in counts.items() if n >= total / 1000
        }
        for token, row in reported.items():
            assert counts[token] >= total / 2000 >= abs(row.n_estimate - counts[token])
            assert row.class_tokens == total


def test_approx_term_counts(spark, exact):
    rows = estimates.approx_term_counts(spark, exact.tables).collect()
    expected_tokens = sorted(
        {token for document in exact.test for token in document.tokens}
    )
    for name, counts in exact.model.counts.items():
        class_rows = [row for row in rows if row["class"] == name]
        assert sorted(row.token for row in class_rows) == expected_tokens
        assert {row.class_tokens for row in class_rows} == {counts.total()}
        overcounts = np.array(
            [row.n_estimate - counts[row.token] for row in class_rows]
        )
        assert overcounts.min() >= 0
        assert np.mean(overcounts <= math.ceil(counts.total() / 100000)) >= 0.99


def test_approx_margin_quantiles(spark, exact):
    margins = defaultdict(list)
    for document, (_, prediction, *_) in zip(exact.test, exact.marked):
        second_best, best = sorted(exact.model.scores(document))[-2:]
        margins[prediction].append(best - second_best)
    rows = sorted(estimates.approx_margin_quantiles(spark, exact.tables).collect())
    assert [row[:2] for row in rows] == [
        (name, pct) for name in sorted(margins) for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for prediction, pct, n_docs, margin in rows:
        sorted_margins = sorted(margins[prediction])
        assert n_docs == len(sorted_margins)
        min_rank = max(math.floor(n_docs * (pct - 0.5) / 100), 1)
        max_rank = min(math.ceil(n_docs * (pct + 0.5) / 100) + 1, n_docs)
        assert (
            sorted_margins[min_rank - 1] - 1e-6
            <= margin
            <= sorted_margins[max_rank - 1] + 1e-6
        )


def test_sampled_accuracy(spark, exact):
    rows = estimates.sampled_accuracy(spark, exact.tables).collect()
    n = len(exact.marked)
    assert abs(len(rows) - n / 10) <= 1.5 * math.sqrt(n) + 1
    assert {row[:3] for row in rows} <= {
        (doc_id, name, is_correct) for doc_id, name, _, is_correct in exact.marked
    }
    for estimate in {row.accuracy_estimate for row in rows}:
        assert estimate == pytest.approx(fmean(row.is_correct for row in rows))
        assert abs(estimate - fmean(row[3] for row in exact.marked)) <= 2.5 / math.sqrt(
            len(rows)
        )


def test_seeded_sample_is_independent_of_partitioning(spark, medium_tables, news_model):
    corpus = Inputs(spark, medium_tables).corpus("test_lines")

    def sample_doc_ids(df, seed):
        return {
            row.doc_id
            for row in sketches.sampled_accuracy(df, news_model, 0.1, seed).collect()
        }

    assert (
        sample_doc_ids(corpus, seed=1)
        == sample_doc_ids(corpus.repartition(3), seed=1)
        != sample_doc_ids(corpus, seed=2)
    )


def test_f1_intervals_match_document_level_bootstrap(spark, exact):
    rows = {
        row["class"]: row
        for row in evaluation.bootstrap_f1_intervals(spark, exact.tables).collect()
    }
    n = len(exact.test)
    weights = np.vstack(
        [
            np.ones(n),
            np.random.default_rng(1).multinomial(n, np.full(n, 1 / n), size=1000),
        ]
    )
    for name in NEWS_CLASSES:
        gold = np.array(
            [name in document.labels for document in exact.test], dtype=float
        )
        predicted = np.array([row[1] == name for row in exact.marked], dtype=float)
        observed_f1, *bootstrap_f1 = (
            2
            * (weights @ (gold * predicted))
            / np.maximum(weights @ (gold + predicted), 1)
        )
        assert rows[name].f1 == pytest.approx(observed_f1)
        bounds = np.quantile(bootstrap_f1, [0.025, 0.975])
        assert [rows[name].f1_low, rows[name].f1_high] == pytest.approx(
            bounds, abs=np.std(bootstrap_f1)
        )
