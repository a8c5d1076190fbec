"""Tests that check jobs against hand-computed results on small synthetic tables.

Each class is trained on a single one-token document, so every prior is 1/4 and a token has likelihood 5/8 in its
own class and 1/8 in the others. Each occurrence therefore adds ln 5 to its class's margin. Ties resolve to CCAT.
"""

from datetime import date, datetime
from math import log

import pytest

from tests import odd_rows
from tests.comparison import assert_rows
from wordodds.queries import evaluation, inspection, saved, selection

EXPECTED_MARGIN = log(5)
TRAINING = ["CCAT\tc", "ECAT\te", "GCAT\tg", "MCAT\tm"]
# Expected predictions: CCAT, ECAT, ECAT, CCAT (tied with GCAT), CCAT, none, and CCAT (all classes tied).
TEST = [
    "CCAT\tc c",
    "CCAT\te",
    "ECAT\te",
    "CCAT,GCAT\tg c",
    "\tc",
    "MCAT\t???",
    "GCAT\tx x",
]


def make_line_rows(lines: list[str]) -> list[tuple]:
    return [
        (number, "b" if number == 7 else "a", line)
        for number, line in enumerate(lines, 1)
    ]


def make_feed_doc(doc_id: int, day: int, labels: str | None, body: str) -> tuple:
    return doc_id, None, None, datetime(2025, 3, day, 23, 59), labels, body


@pytest.fixture
def run(spark, tmp_path):
    default_tables = {
        "train_lines": make_line_rows(TRAINING),
        "test_lines": make_line_rows(TEST),
    }
    return lambda job, **overrides: job(
        spark, odd_rows.write_tables(tmp_path, **default_tables | overrides)
    )


def test_precision_and_recall(run):
    expected = [
        ("CCAT", 3, 4, 2, 2 / 4, 2 / 3, 4 / 7),
        ("ECAT", 1, 2, 1, 1 / 2, 1.0, 2 / 3),
        ("GCAT", 2, 0, 0, 0.0, 0.0, 0.0),
        ("MCAT", 0, 0, 0, 0.0, 0.0, 0.0),
        ("micro", 6, 6, 3, 1 / 2, 1 / 2, 1 / 2),
        ("macro", 6, 6, 3, 1 / 4, 5 / 12, 13 / 42),
    ]
    assert_rows(run(evaluation.class_precision_recall), expected)


def test_ranking_quality(run):
    # In units of ln 5, the CCAT margins are 2, 0 and -1 for positive documents, and 1, 0 and -1 for negative ones.
    expected = [
        ("CCAT", 3, 3, (3 + 1.5 + 0.5) / 9, (1 / 1 + 2 / 4 + 3 / 6) / 3),
        ("ECAT", 1, 5, 4.5 / 5, 1 / 2),
        ("GCAT", 2, 4, 1.0, 1.0),
        ("MCAT", 0, 6, None, None),
    ]
    assert_rows(run(evaluation.class_ranking_quality), expected)


def test_threshold_tuning(run):
    expected = [
        ("CCAT", -1.6094, 6, 3, 3, 6 / 9),
        ("ECAT", 1.6094, 2, 1, 1, 2 / 3),
        ("GCAT", 0.0, 2, 2, 2, 1.0),
    ]
    assert_rows(run(evaluation.tune_class_thresholds), expected)


def test_calibration(run):
    # The confidences are 1/4, 5/12, 5/8 (three documents) and 25/28.
    expected = [
        (2, 1, 0, 0.0, 0.25),
        (4, 1, 1, 1.0, 0.416667),
        (6, 3, 1, 1 / 3, 0.625),
        (8, 1, 1, 1.0, 0.892857),
    ]
    assert_rows(run(evaluation.calibration_bins), expected)


def test_class_shares(run):
    feed = [
        make_feed_doc(doc_id, 3, "MCAT", body) for doc_id, body in enumerate("ccc?ee")
    ]
    expected = [
        ("CCAT", 5, 3, 2 / 3, 1 / 2, 0.6),
        ("ECAT", 5, 2, 1.0, 1 / 4, 0.2),
        ("GCAT", 5, 0, 0.0, 0.0, None),
        ("MCAT", 5, 0, None, 0.0, None),
    ]
    actual = run(evaluation.estimate_class_shares, feed_docs=feed * 2)
    assert_rows(actual, [(date(2025, 3, 3), *row) for row in expected])


def test_explanations(run):
    expected = [
        (1, 1, "CCAT", "ECAT", "c", 2 * EXPECTED_MARGIN),
        (2, 1, "ECAT", "CCAT", "e", EXPECTED_MARGIN),
        (3, 1, "ECAT", "CCAT", "e", EXPECTED_MARGIN),
        (4, 1, "CCAT", "GCAT", "c", EXPECTED_MARGIN),
        (4, 2, "CCAT", "GCAT", "g", -EXPECTED_MARGIN),
        (5, 1, "CCAT", "ECAT", "c", EXPECTED_MARGIN),
        (7, 1, "CCAT", "ECAT", "x", 0.0),
    ]
    assert_rows(run(inspection.explain_predictions), expected)


def test_unseen_tokens(run):
    assert_rows(
        run(inspection.unseen_token_rates),
        [("a", 6, 7, 0, 0, 0, 0.0), ("b", 1, 2, 2, 1, 1, 1.0)],
    )


def test_cross_validation(run):
    # Both ECAT documents are held out in fold 2, so their token is out of vocabulary for that fold's model.
    lines = {0: "CCAT\tc", 1: "CCAT\tc", 2: "ECAT\te", 7: "ECAT\te", -2: "GCAT\t???"}
    scored_folds = [(0, 4, 2, 1, 1, 1.0), (1, 4, 2, 1, 1, 1.0), (2, 3, 1, 2, 0, 0.0)]
    expected = [*scored_folds, (3, 4, 2, 0, 0, None), (4, 5, 2, 0, 0, None)]
    assert_rows(
        run(
            selection.cross_validate,
            train_lines=[(n, "a", line) for n, line in lines.items()],
        ),
        expected,
    )


def test_daily_retraining(run):
    # The new token predicts ECAT only after the model is retrained on the first day's data.
    feed = [
        make_feed_doc(1, 3, "ECAT", "n"),
        make_feed_doc(2, 4, "ECAT", "n"),
        make_feed_doc(3, 4, None, "c"),
        make_feed_doc(1, 3, "ECAT", "n"),
    ]
    expected = [(date(2025, 3, 3), 4, 4, 1, 0, 0), (date(2025, 3, 4), 5, 5, 1, 0, 1)]
    assert_rows(run(selection.backtest_daily_retraining, feed_docs=feed), expected)


def test_smoothing_sweep(run):
    # CCAT scores (2 + m/4)(m/2)/(2 + m) vs. ECAT's (1 + m/4)(1 + m/2)/(1 + m): lower at m = 10, higher for m >= 100.
    train_rows = make_line_rows(["CCAT\ta", "CCAT\ta", "ECAT\tb"])
    expected = [
        (m, 1, int(m >= 100), float(m >= 100), m == 100)
        for m in (1, 10, 100, 1000, 10_000, 100_000)
    ]
    assert_rows(
        run(
            selection.smoothing_sweep,
            train_lines=train_rows,
            test_lines=make_line_rows(["CCAT\tb"]),
        ),
        expected,
    )


def test_pruning_sweep(run):
    # A test document whose token is pruned is predicted as CCAT, the majority class.
    train_rows = make_line_rows(["CCAT\ta a", "CCAT\ta", "ECAT\tb b z"])
    test_rows = make_line_rows(["CCAT\ta", "ECAT\tb", "ECAT\tz"])
    expected = [
        (1, 3, 3, 3, 3, 1.0),
        (2, 2, 2, 3, 2, 2 / 3),
        *((min_count, 0, 0, 3, 1, 1 / 3) for min_count in (5, 20, 100)),
    ]
    assert_rows(
        run(
            selection.vocabulary_pruning_sweep,
            train_lines=train_rows,
            test_lines=test_rows,
        ),
        expected,
    )


def test_drift(run):
    models = {
        "main": ["CCAT a 1", "CCAT b 1", "ECAT a 1", "GCAT a 1"],
        "other": [
            "CCAT a 1",
            "CCAT a 1",
            "CCAT c 2",
            "ECAT a 5",
            "ECAT b 0",
            "GCAT b 1",
            "MCAT a 1",
        ],
    }
    expected = [
        ("CCAT", 1, 1, 1, 0.5),
        ("ECAT", 1, 0, 0, 0.0),
        ("GCAT", 0, 1, 1, 1.0),
        ("MCAT", 0, 0, 1, None),
    ]
    actual = run(
        saved.saved_model_drift,
        count_lines=[(name, "part", line) for name in models for line in models[name]],
    )
    assert_rows(actual, [("other", *row) for row in expected])


def test_compare_prediction_runs(run):
    # All six documents are labeled CCAT. The last document appears only in the first run.
    runs = {"a": "CCCECC", "b": "CEGEM"}
    lines = [
        (name, "part", f"<labels>CCAT<id>{n}\t{c}CAT -1")
        for name in runs
        for n, c in enumerate(runs[name])
    ]
    lower_scoring_duplicate = ("b", "part", "<labels>CCAT<id>1\tCCAT -2")
    actual = run(
        saved.compare_prediction_runs,
        prediction_lines=[*lines, lower_scoring_duplicate],
    )
    assert_rows(actual, [("a", "b", 5, 2, 1, 3, 0, 3.0)])
