"""Model validation on held-out documents, without a separate training run per split."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, get, isnotnull, lit, pmod

from wordodds.classes import normalize_classes
from wordodds.functions.arrays import elementwise
from wordodds.functions.labels import class_names, has_class, multi_hot_encode
from wordodds.operators.documents import term_frequencies, tokenize
from wordodds.operators.evaluation import mark_correct, with_accuracy
from wordodds.operators.families import MemberSpec, ModelFamily, train_family
from wordodds.operators.lookup import lookup_join
from wordodds.operators.model import count_by_class, model_from_counts
from wordodds.operators.scoring import predict
from wordodds.storage.local import create_local_dataframe


def holdout_split(documents: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split documents into training and test sets. The test set is fold 0 of `cross_validate`."""
    is_held_out = pmod("doc_id", folds) == 0
    return documents.filter(~is_held_out), documents.filter(is_held_out)


def member_accuracy(
    family: ModelFamily, predictions: DataFrame, **extra_conditions: Column
) -> DataFrame:
    """Return ``train_docs``, ``vocab_size`` and accuracy per ``member``, including members with no predictions.

    Each keyword argument adds a column counting the predictions that match its condition.
    """
    conditions = {"total": lit(True), "correct": col("is_correct"), **extra_conditions}
    counts = (
        mark_correct(predictions)
        .groupBy("member")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    members = create_local_dataframe(
        predictions.sparkSession,
        [
            (index, member.n_docs, member.vocab_size)
            for index, member in enumerate(family.members)
        ],
        "member int, train_docs bigint, vocab_size bigint",
    )
    return with_accuracy(
        members.join(counts, "member", "left").fillna(0, list(conditions))
    )


def cross_validate(
    documents: DataFrame, classes: Sequence[str], folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation and return the accuracy per ``fold``. Folds are assigned by ``doc_id mod folds``."""
    classes = normalize_classes(classes)
    fold_docs = documents.select(
        "doc_id", "labels", pmod("doc_id", folds).cast("int").alias("member"), "tokens"
    )
    family = train_family(
        fold_docs,
        [MemberSpec(classes, expr(f"member <> {fold}")) for fold in range(folds)],
    )
    scored = family.score(fold_docs.filter(col("member").isin(family.usable)))
    return member_accuracy(
        family, family.predict(scored, col("member"))
    ).withColumnRenamed("member", "fold")


def evaluate_tasks(
    training: DataFrame, held_out: DataFrame, tasks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Train one model per ``task`` and return its accuracy with the majority-class baseline, ``majority_correct``.

    ``tasks`` maps each label column name to its class list. A document is excluded from a task if that column is
    null.
    """
    specs = [
        MemberSpec(normalize_classes(classes), isnotnull(task), task)
        for task, classes in tasks.items()
    ]
    family = train_family(training, specs)
    for member in family.members:
        member.require_usable()
    majority = class_names(
        [member.classes[np.argmax(member.class_docs)] for member in family.members]
    )
    predictions = (
        family.predict_each(family.score(held_out.select("doc_id", *tasks, "tokens")))
        .withColumn("labels", get(array(*tasks), "member"))
        .filter("labels IS NOT NULL")
    )
    return member_accuracy(
        family,
        predictions,
        majority_correct=has_class("labels", get(majority, "member")),
    ).select(
        get(lit(list(tasks)), "member").alias("task"),
        "total",
        "correct",
        "majority_correct",
        "accuracy",
    )


def leave_one_out(corpus: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the leave-one-out ``prediction`` and ``score`` for each document in a corpus.

    The model is trained once, and each document's contribution is subtracted from the counts at scoring time. Tokens
    unique to the document are also excluded from the vocabulary; if that leaves it empty, the document is dropped.
    """
    classes = normalize_classes(classes)
    n_classes = len(classes)
    documents = tokenize(corpus.select("doc_id", "labels", "body"))
    model = model_from_counts(count_by_class(documents, classes), classes)
    statistics = model.statistics
    remaining_vocab_size = f"double({statistics.vocab_size} - count_if(total = tf) OVER (PARTITION BY doc_id))"
    membership = multi_hot_encode("labels", classes)
    sums = elementwise(
        "sum(tf * log1p((counts[{i}] - member[{i}] * tf) * vocab_size))", n_classes
    )
    scores = elementwise(
        "ln(({docs} - member[{i}] + {pseudo_docs}) / {n_docs})"
        " - n_tokens * ln(vocab_size * ({tokens} - member[{i}] * n_tokens + 1)) + sums[{i}]",
        n_classes,
        docs=statistics.class_docs,
        tokens=statistics.class_tokens,
        pseudo_docs=[1 / n_classes] * n_classes,
        n_docs=[statistics.n_docs] * n_classes,
    )
    scored = (
        lookup_join(
            documents.withColumn("member", membership), model.table, term_frequencies
        )
        .withColumn("vocab_size", expr(remaining_vocab_size))
        .filter("vocab_size > 0")
        .groupBy("doc_id", "labels", "vocab_size")
        .agg(F.sum("tf").alias("n_tokens"), sums.alias("sums"))
        .withColumn("member", membership)
        .select("doc_id", "labels", scores.alias("scores"))
    )
    return predict(scored, classes).drop("scores")
