"""Evaluation metrics. A prediction is correct if it matches any of the document's gold labels."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    nullif,
    sort_array,
    transform,
    try_divide,
    when,
)

from wordodds.functions.labels import class_names, extract_classes, has_class
from wordodds.functions.scores import (
    MARGIN_DECIMALS,
    accuracy_report,
    score_margin,
    argsort_desc,
)
from wordodds.operators.model import explode_by_class
from wordodds.operators.ordering import with_descending_running_totals
from wordodds.storage.local import create_local_dataframe

# Placeholder gold class for documents that have none.
NO_CLASS = "NONE"
# Margins are rounded, so a bucket of this width holds at most 10 ** MARGIN_DECIMALS distinct values.
MARGIN_BUCKET_WIDTH = 1.0


def mark_correct(predictions: DataFrame) -> DataFrame:
    """Add ``is_correct``, which is true when ``labels`` contains the prediction."""
    return predictions.withColumn("is_correct", has_class("labels", "prediction"))


def with_gold_rank(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``gold_rank``, the best 1-based rank among the document's gold classes, or null if it has none."""
    names = class_names(classes)
    is_gold = transform(
        argsort_desc("scores"), lambda index: has_class("labels", get(names, index))
    )
    return scored.withColumn(
        "gold_rank", nullif(array_position(is_gold, True), lit(0)).cast("int")
    )


def with_accuracy(totals: DataFrame) -> DataFrame:
    """Add ``accuracy`` as ``correct / total``, or null when the total is 0."""
    return totals.withColumn("accuracy", try_divide("correct", "total"))


def with_report(totals: DataFrame) -> DataFrame:
    """Add a ``report`` string formatted from ``correct`` and ``total``."""
    return totals.withColumn("report", accuracy_report("correct", "total"))


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``total``, ``correct`` and ``accuracy``, overall or grouped by ``by``."""
    grouped = mark_correct(predictions).groupBy(*by)
    return with_accuracy(
        grouped.agg(expr("count(*) AS total"), expr("count_if(is_correct) AS correct"))
    )


def accuracy_by_length(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per length bucket, where ``min_tokens`` is ``n_tokens`` rounded down to a power of two."""
    length_bucket = expr("shiftleft(1L, length(bin(n_tokens)) - 1)")
    return accuracy(
        predictions.withColumn("min_tokens", length_bucket), by=["min_tokens"]
    )


def confusion_matrix(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute ``n_docs`` for every ``gold_class`` and ``prediction`` pair, and its ``share`` of the gold class.

    Multi-label documents are counted under each of their classes, and documents with no class under `NO_CLASS`.
    """
    pairs = predictions.select(
        explode_outer(extract_classes("labels", classes)).alias("gold"), "prediction"
    )
    default_rows = create_local_dataframe(
        predictions.sparkSession,
        [
            (gold, prediction, 0)
            for gold in (*classes, NO_CLASS)
            for prediction in classes
        ],
        "gold_class string, prediction string, n_docs bigint",
    )
    return (
        default_rows.union(
            pairs.select(coalesce("gold", lit(NO_CLASS)), "prediction", lit(1))
        )
        .groupBy("gold_class", "prediction")
        .agg(F.sum("n_docs").alias("n_docs"))
        .withColumn(
            "share",
            try_divide(
                "n_docs", F.sum("n_docs").over(Window.partitionBy("gold_class"))
            ),
        )
    )


def class_outcomes(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Count the actual (``support``), ``predicted`` and true (``hits``) positives for every ``class``."""
    gold_or_predicted = array_union(
        extract_classes("labels", classes), array("prediction")
    )
    outcomes = predictions.withColumn("class", explode(gold_or_predicted)).select(
        "class", has_class("labels", "class"), expr("class = prediction")
    )
    default_rows = create_local_dataframe(
        predictions.sparkSession,
        [(name, False, False) for name in classes],
        "class string, is_gold boolean, is_predicted boolean",
    )
    return (
        default_rows.union(outcomes)
        .groupBy("class")
        .agg(
            expr("count_if(is_gold) AS support"),
            expr("count_if(is_predicted) AS predicted"),
            expr("count_if(is_gold AND is_predicted) AS hits"),
        )
    )


def precision_recall(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return `class_outcomes` with ``precision``, ``recall`` and ``f1``, plus ``micro`` and ``macro`` average rows.

    Both rows hold the summed counts. ``micro`` derives its metrics from those sums and ``macro`` averages the
    per-class metrics.
    """
    count_cols = ("support", "predicted", "hits")
    metrics = {
        "precision": expr("nvl(try_divide(hits, predicted), 0D)"),
        "recall": expr("nvl(try_divide(hits, support), 0D)"),
        "f1": expr("nvl(try_divide(2 * hits, predicted + support), 0D)"),
    }
    with_totals = (
        class_outcomes(predictions, classes)
        .withColumns(metrics)
        .rollup("class")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *(avg(name).alias(name) for name in metrics),
        )
    )
    return with_totals.selectExpr(
        "*", "explode(if(class IS NULL, array('micro', 'macro'), array(''))) average"
    ).select(
        coalesce("class", "average").alias("class"),
        *count_cols,
        *(
            when(expr("average = 'micro'"), metric).otherwise(col(name)).alias(name)
            for name, metric in metrics.items()
        ),
    )


def bootstrap_f1(
    predictions: DataFrame,
    classes: Sequence[str],
    resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute per-class ``f1`` with a Poisson bootstrap percentile interval, ``f1_low`` to ``f1_high``.

    Each resample gives every document a Poisson(1) weight. F1 depends only on the true positive and error counts, and
    the sum of n such weights is Poisson(n), so documents are aggregated once and only those two counts are resampled.
    """
    rng = np.random.default_rng(seed)
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def f1_score(tp, errors):
        return 2 * tp / np.maximum(2 * tp + errors, 1)

    def compute_interval(
        class_name: str, support: int, predicted: int, tp: int
    ) -> tuple:
        errors = support + predicted - 2 * tp
        resampled_f1 = f1_score(
            rng.poisson(tp, resamples), rng.poisson(errors, resamples)
        )
        return class_name, f1_score(tp, errors), *np.quantile(resampled_f1, quantiles)

    intervals = [
        compute_interval(*row)
        for row in sorted(class_outcomes(predictions, classes).collect())
    ]
    return create_local_dataframe(
        predictions.sparkSession,
        intervals,
        "class string, f1 double, f1_low double, f1_high double",
    )


def margin_curve(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Count one-vs-rest ``positives`` and ``negatives`` for each ``class`` and distinct ``margin``.

    The margin is the class's score minus the highest other score, rounded. ``running_*`` columns count the documents
    at or above that margin and ``total_*`` columns count all documents.
    """
    with_sorted_scores = scored.select(
        "labels", "scores", sort_array("scores", asc=False).alias("descending")
    )
    margin = F.round(score_margin(col("score"), col("descending")), MARGIN_DECIMALS)
    is_positive = has_class("labels", "class")
    margin_counts = (
        explode_by_class(with_sorted_scores, classes, score="scores")
        .groupBy("class", margin.alias("margin"))
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )
    return with_descending_running_totals(
        margin_counts,
        "class",
        "margin",
        ["positives", "negatives"],
        MARGIN_BUCKET_WIDTH,
    )


def ranking_quality(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives``, exact ROC ``auc`` and ``average_precision`` for every ``class``."""
    metric_terms = margin_curve(scored, classes).selectExpr(
        "class",
        "positives",
        "negatives",
        "negatives * (running_positives - positives / 2D)",
        "positives * (running_positives / (running_positives + running_negatives))",
    )
    default_rows = create_local_dataframe(
        scored.sparkSession,
        [(name, 0, 0, 0.0, 0.0) for name in classes],
        "class string, positives bigint, negatives bigint, pairs_won double, precisions double",
    )
    return (
        default_rows.union(metric_terms)
        .groupBy("class")
        .agg(*(F.sum(name).alias(name) for name in default_rows.columns[1:]))
        .selectExpr(
            "class",
            "positives",
            "negatives",
            "try_divide(pairs_won, double(positives) * negatives) AS auc",
            "try_divide(precisions, positives) AS average_precision",
        )
    )


def best_thresholds(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Find the margin ``threshold`` that maximizes ``f1`` for each ``class`` with support; ties go to the highest."""
    candidate = expr("""struct(
            2 * running_positives / (running_positives + running_negatives + total_positives) AS f1,
            margin AS threshold,
            running_positives + running_negatives AS accepted,
            running_positives AS hits,
            total_positives AS support)""")
    return (
        margin_curve(scored, classes)
        .filter("total_positives > 0")
        .groupBy("class")
        .agg(F.max(candidate).alias("best"))
        .select(
            "class",
            "best.threshold",
            "best.accepted",
            "best.hits",
            "best.support",
            "best.f1",
        )
    )
