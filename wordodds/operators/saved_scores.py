"""Aggregate and compare the scores that earlier runs saved.

*Saved scores* have ``labels``, ``doc_id``, ``class`` and ``score``. IDs are positions within a file, so a document is
identified only by the composite key of ``labels`` and ``doc_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    element_at,
    expr,
    get,
    posexplode,
    sort_array,
    struct,
)

from wordodds.functions.arrays import elementwise, lit_array
from wordodds.functions.labels import class_names, class_index, has_class
from wordodds.operators.evaluation import with_accuracy, with_report
from wordodds.operators.model import ModelStatistics, UnusableModelError

DOCUMENT_KEY = ("labels", "doc_id")


def sum_token_scores(token_scores: DataFrame, statistics: ModelStatistics) -> DataFrame:
    """Return ``n_tokens`` and ``score`` (token log-likelihoods plus the log prior) per document and ``class``."""
    if min(statistics.n_docs, *statistics.class_docs) < 0:
        raise UnusableModelError(f"a document count is negative in {statistics}")
    log_prior = get(
        lit_array(statistics.log_priors()), class_index("class", statistics.classes)
    )
    return token_scores.groupBy(*DOCUMENT_KEY, "class").agg(
        count("*").alias("n_tokens"), (F.sum("score") + log_prior).alias("score")
    )


def run_accuracy(predictions: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return ``correct`` and ``total`` predictions, ``rejected`` lines, ``accuracy`` and ``report`` per ``run_name``."""
    outcomes = predictions.select(
        "run_name", has_class("labels", "class").alias("is_correct")
    )
    totals = (
        outcomes.unionByName(rejected.select("run_name"), allowMissingColumns=True)
        .groupBy("run_name")
        .agg(
            expr("count_if(is_correct) AS correct"),
            expr("count(is_correct) AS total"),
            expr("count_if(is_correct IS NULL) AS rejected"),
        )
    )
    return with_report(with_accuracy(totals))


def compare_runs(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute agreement counts and McNemar's statistic for each pair of runs, over the documents both predicted.

    Documents are first grouped by their outcomes across all runs. Runs are then compared once per distinct set of
    outcomes instead of once per document.
    """
    classes = sorted(classes)
    predicted_class = element_at(
        class_names(classes), expr("int(array_position(scores, array_max(scores)))")
    )
    outcome = struct(
        "run_name", "prediction", has_class("labels", "prediction").alias("is_correct")
    )
    outcome_set_counts = (
        predictions.withColumn("position", class_index("class", classes))
        .groupBy("run_name", *DOCUMENT_KEY)
        .agg(
            elementwise("max(if(position = {i}, score, NULL))", len(classes)).alias(
                "scores"
            )
        )
        .withColumn("prediction", predicted_class)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(outcome)).alias("verdicts"))
        .groupBy("verdicts")
        .count()
    )
    return (
        outcome_set_counts.select("*", posexplode("verdicts").alias("position", "a"))
        .selectExpr(
            "count", "a", "explode(slice(verdicts, position + 2, size(verdicts))) AS b"
        )
        .groupBy(expr("a.run_name AS run_a"), expr("b.run_name AS run_b"))
        .agg(
            expr("sum(count) AS n_docs"),
            expr("sum(if(a.prediction = b.prediction, count, 0)) AS agree"),
            expr("sum(if(a.is_correct AND b.is_correct, count, 0)) AS both_correct"),
            expr("sum(if(a.is_correct AND NOT b.is_correct, count, 0)) AS only_a"),
            expr("sum(if(b.is_correct AND NOT a.is_correct, count, 0)) AS only_b"),
        )
        .withColumn(
            "mcnemar", expr("try_divide(pow(only_a - only_b, 2), only_a + only_b)")
        )
    )
