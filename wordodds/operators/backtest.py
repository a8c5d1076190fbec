"""Backtest daily retraining against a fixed model by replaying a labelled feed day by day.

No model is actually retrained. Tokens are counted per day, and a running total gives each token's counts as of the
start of each day it occurs on. Each window partition has at most one row per day, regardless of token frequency.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    expr,
    get,
    unix_date,
)

from wordodds.classes import normalize_classes
from wordodds.functions.arrays import elementwise
from wordodds.functions.labels import class_names, has_class
from wordodds.functions.scores import argmax
from wordodds.operators.counting import IS_SENTINEL, IS_TOKEN
from wordodds.operators.documents import occurrences, tokenize
from wordodds.operators.lookup import (
    LookupTable,
    lookup_join,
    build_lookup_table,
    sum_token_weights,
)
from wordodds.operators.model import ModelStatistics, count_by_class
from wordodds.storage.local import create_local_dataframe

# Weights vary by day, so lookups use a composite key of token and day.
TOKEN_DAY_KEY = "concat_ws('@', token, day)"


def _build_token_history(
    train_df: DataFrame, feed_df: DataFrame, classes: Sequence[str]
) -> LookupTable:
    """Build a (token, day) lookup of daily ``counts``, ``fixed`` model counts and cumulative ``earlier`` counts."""
    n_classes = len(classes)
    # Training rows have a null day, so they sort before all feed rows.
    all_docs = feed_df.drop("doc_id").unionByName(
        train_df.select("labels", "tokens"), allowMissingColumns=True
    )
    window = "OVER (PARTITION BY token ORDER BY day NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    history = count_by_class(all_docs, classes, by=["day"]).select(
        "*",
        expr(f"{TOKEN_DAY_KEY} AS token_of_day"),
        expr(f"count(*) {window} = 0 AS is_new"),
        elementwise(
            f"nvl(sum(if(day IS NULL, counts[{{i}}], 0)) {window}, 0)", n_classes
        ).alias("fixed"),
        elementwise(f"nvl(sum(counts[{{i}}]) {window}, 0)", n_classes).alias("earlier"),
    )
    return build_lookup_table(history, "token_of_day", width=2 * n_classes)


def _add_statistics(model: ModelStatistics, gain: Row) -> ModelStatistics:
    return ModelStatistics(
        model.classes,
        list(map(add, model.class_docs, gain.class_docs)),
        list(map(add, model.class_tokens, gain.class_tokens)),
        model.n_docs + gain.n_docs,
        model.vocab_size + gain.vocab_size,
    )


def _build_daily_models(
    history: DataFrame, classes: Sequence[str]
) -> tuple[ModelStatistics, LookupTable]:
    """Return the fixed model's statistics and a per-day lookup of score terms (fixed model first, then retrained)."""
    n_classes = len(classes)
    daily_deltas = history.groupBy("day").agg(
        elementwise(f"sum(if({IS_SENTINEL}, counts[{{i}}], 0))", n_classes).alias(
            "class_docs"
        ),
        elementwise(f"sum(if({IS_TOKEN}, counts[{{i}}], 0))", n_classes).alias(
            "class_tokens"
        ),
        expr(f"sum(if({IS_SENTINEL}, total, 0)) AS n_docs"),
        expr(f"count_if({IS_TOKEN} AND is_new) AS vocab_size"),
    )
    deltas_by_day = {delta.day: delta for delta in daily_deltas.collect()}
    fixed_model = ModelStatistics(
        classes, [0] * n_classes, [0] * n_classes, n_docs=0, vocab_size=0
    )
    if None in deltas_by_day:
        fixed_model = _add_statistics(fixed_model, deltas_by_day.pop(None))
    bias = fixed_model.log_priors()
    per_token = fixed_model.unseen_log_likelihoods()
    days = sorted(deltas_by_day)
    rows = [
        (
            day,
            model.n_docs,
            model.vocab_size,
            bias + model.log_priors(),
            per_token + model.unseen_log_likelihoods(),
        )
        for day, model in zip(
            days,
            accumulate(
                map(deltas_by_day.get, days), _add_statistics, initial=fixed_model
            ),
        )
    ]
    schema = "day int, train_docs bigint, vocab_size bigint, bias array<double>, per_token array<double>"
    return fixed_model, build_lookup_table(
        create_local_dataframe(history.sparkSession, rows, schema),
        "day",
        width=4 * n_classes + 2,
    )


def backtest_retraining(
    train_df: DataFrame, feed_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Evaluate each ``received_day`` of ``feed_df`` with a fixed model and one also trained on all prior days.

    Both inputs are corpora. Returns one row per day with the retrained model's ``train_docs`` and ``vocab_size``, the
    ``total`` number of scored documents, ``correct_fixed`` and ``correct_retrained``.
    """
    classes = normalize_classes(classes)
    n_classes = len(classes)
    feed_df = tokenize(
        feed_df.select(
            "doc_id", "labels", unix_date("received_day").alias("day"), "body"
        )
    )
    history = _build_token_history(tokenize(train_df), feed_df, classes)
    fixed_model, daily_models = _build_daily_models(history.rows, classes)

    weights = lookup_join(history.rows.filter("day IS NOT NULL"), daily_models).select(
        col("token_of_day").alias("token"),
        concat(
            elementwise(f"log1p(fixed[{{i}}] * {fixed_model.vocab_size}D)", n_classes),
            elementwise("log1p(earlier[{i}] * double(vocab_size))", n_classes),
        ).alias("weights"),
    )
    weight_sums = sum_token_weights(
        feed_df,
        replace(history, rows=weights, key="token"),
        lambda documents: occurrences(documents).withColumn(
            "token", expr(TOKEN_DAY_KEY)
        ),
    )
    correct_counts = (
        count_if(
            has_class(
                "labels",
                get(class_names(classes), argmax(F.slice("scores", start, n_classes))),
            )
        )
        for start in (1, n_classes + 1)
    )
    metrics = (
        lookup_join(weight_sums, daily_models)
        .withColumn(
            "scores",
            elementwise(
                "bias[{i}] + n_tokens * per_token[{i}] + sums[{i}]", 2 * n_classes
            ),
        )
        .groupBy("day")
        .agg(count("*"), *correct_counts)
        .toDF("day", "total", "correct_fixed", "correct_retrained")
    )
    return (
        daily_models.rows.join(metrics, "day", "left")
        .select(
            date_from_unix_date("day").alias("received_day"),
            "train_docs",
            "vocab_size",
            *metrics.columns[1:],
        )
        .fillna(0)
    )
