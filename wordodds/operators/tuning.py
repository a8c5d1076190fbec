"""Sweeps over a single hyperparameter. Each reads the training data once and the test data once."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    inline,
    pmod,
    struct,
    when,
)

from wordodds.classes import normalize_classes
from wordodds.functions.arrays import elementwise, lit_array
from wordodds.operators.families import MemberSpec, ModelFamily, train_family
from wordodds.operators.model import Model
from wordodds.operators.scoring import LinearScorer
from wordodds.operators.validation import member_accuracy

ACCURACY_COLUMNS = ("total", "correct", "accuracy")


def _member_value(values: Sequence[float]) -> Column:
    return get(lit_array(values), "member")


def smoothing_sweep(
    model: Model, documents: DataFrame, strengths: Sequence[float]
) -> DataFrame:
    """Evaluate each smoothing strength ``m``. ``is_best`` marks the most accurate, with ties going to the smallest."""
    repeated_counts = flatten(array_repeat("counts", len(strengths))).alias("counts")
    family = ModelFamily(
        model.table.select(repeated_counts, width=len(strengths) * len(model.classes)),
        [model.with_smoothing(strength).statistics for strength in strengths],
    )
    results = member_accuracy(family, family.predict_each(family.score(documents)))
    return (
        results.select(_member_value(strengths).alias("m"), *ACCURACY_COLUMNS)
        .agg(
            collect_list(struct("*")).alias("results"),
            expr("min_by(m, struct(-correct, m)) AS best"),
        )
        .select(inline("results"), "best")
        .select("m", *ACCURACY_COLUMNS, expr("m = best AS is_best"))
    )


def learning_curve(
    training: DataFrame,
    documents: DataFrame,
    classes: Sequence[str],
    percents: Sequence[int],
) -> DataFrame:
    """Return the accuracy of models trained on growing, nested subsets of ``training``, chosen by ``doc_id mod 100``."""
    classes = normalize_classes(classes)
    family = train_family(
        training,
        [MemberSpec(classes, pmod("doc_id", 100) < percent) for percent in percents],
    )
    return member_accuracy(family, family.predict_each(family.score(documents))).select(
        _member_value(percents).cast("int").alias("train_percent"),
        "train_docs",
        "vocab_size",
        *ACCURACY_COLUMNS,
    )


def pruning_sweep(
    model: Model, documents: DataFrame, min_counts: Sequence[int]
) -> DataFrame:
    """Return the model's size and accuracy when only tokens with at least ``min_count`` occurrences are kept.

    All other tokens, including unseen ones, are ignored in training and in scoring. A document that has only such
    tokens is classified by the prior.
    """
    width = len(model.classes)
    pruned_sizes = (
        model.table.rows.withColumn(
            "min_count", explode(lit_array(sorted(set(min_counts))))
        )
        .filter("total >= min_count")
        .groupBy("min_count")
        .agg(
            expr("count(*) AS vocab_size"),
            elementwise("sum(counts[{i}])", width).alias("class_tokens"),
            elementwise("count_if(counts[{i}] > 0)", width).alias("class_vocab"),
        )
    )
    sizes_by_min_count = {
        min_count: sizes for min_count, *sizes in pruned_sizes.collect()
    }
    members, model_rows, weights = [], [], []
    zero_weights = lit_array([0.0] * width)
    for min_count in min_counts:
        vocab_size, class_tokens, class_vocab = sizes_by_min_count.get(
            min_count, (0, [0] * width, [])
        )
        pruned_stats = replace(
            model.statistics, class_tokens=class_tokens, vocab_size=vocab_size
        )
        members.append(pruned_stats)
        model_rows.append(sum(class_vocab))
        weights.append(
            when(col("total") >= min_count, pruned_stats.log_likelihoods()).otherwise(
                zero_weights
            )
        )

    bias = [prior for member in members for prior in member.log_priors()]
    table = model.table.select(concat(*weights).alias("weights"), width=len(bias))
    scored = LinearScorer(table, per_token=[0.0] * len(bias), bias=bias).score(
        documents
    )
    family = ModelFamily(table, members)
    return member_accuracy(
        family, family.predict_each(scored, range(len(members)))
    ).select(
        _member_value(min_counts).cast("int").alias("min_count"),
        "vocab_size",
        _member_value(model_rows).alias("model_rows"),
        *ACCURACY_COLUMNS,
    )
