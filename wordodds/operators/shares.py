"""Estimate class prevalence in an unlabelled feed (Forman, "Counting Positives Accurately", 2005)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wordodds.functions.arrays import elementwise
from wordodds.functions.labels import class_index, multi_hot_encode
from wordodds.operators.model import explode_by_class


def error_rates(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute the true positive rate (``hit_rate``) and false positive rate (``false_rate``) of each ``class``.

    Only documents with at least one class are included. A rate is null if its denominator is zero.
    """
    true_labels = multi_hot_encode("labels", classes)
    predicted_index = class_index("prediction", classes)
    encoded = predictions.select(
        true_labels.alias("gold"), predicted_index.alias("best")
    )
    rates = encoded.filter("array_contains(gold, 1L)").agg(
        elementwise(
            "avg(if(gold[{i}] = 1, double(best = {i}), NULL))", len(classes)
        ).alias("hit_rates"),
        elementwise(
            "avg(if(gold[{i}] = 0, double(best = {i}), NULL))", len(classes)
        ).alias("false_rates"),
    )
    return explode_by_class(
        rates, classes, hit_rate="hit_rates", false_rate="false_rates"
    ).drop("hit_rates", "false_rates")


def adjusted_shares(
    predictions: DataFrame, group_col: str, rates: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Compute each class's share of the predictions per ``group_col`` value, adjusted for the `error_rates`.

    ``estimated_share`` is clipped to [0, 1], and is null for a class that the model predicts no better than chance.
    """
    prediction_counts = (
        predictions.withColumn("best", class_index("prediction", classes))
        .groupBy(group_col)
        .agg(
            expr("count(*) AS n_docs"),
            elementwise("count_if(best = {i})", len(classes)).alias("counts"),
        )
    )
    share = "greatest(0D, least(1D, (predicted / n_docs - false_rate) / (hit_rate - false_rate)))"
    return (
        explode_by_class(prediction_counts, classes, predicted="counts")
        .join(broadcast(rates), "class")
        .select(group_col, "class", "n_docs", "predicted", "hit_rate", "false_rate")
        .withColumn(
            "estimated_share", expr(f"if(hit_rate > false_rate, {share}, NULL)")
        )
    )
