"""Naive Bayes variants. All are linear in the token features, so they share the same scoring join."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, flatten, get, lit, transform

from wordodds.classes import normalize_classes
from wordodds.functions.arrays import elementwise
from wordodds.functions.labels import class_index, has_class, multi_hot_encode
from wordodds.functions.scores import SCORE_DECIMALS
from wordodds.functions.text import hash_tokens
from wordodds.operators.counting import count_tokens, materialize_counts
from wordodds.operators.documents import deduplicate_tokens
from wordodds.operators.families import MemberSpec, train_family
from wordodds.operators.model import (
    ModelStatistics,
    model_from_counts,
    explode_by_class,
    train,
)
from wordodds.operators.scoring import (
    LinearScorer,
    classify,
    predict,
    word_count_scorer,
)


def classify_complement(
    training: DataFrame, documents: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Classify with complement naive Bayes (Rennie et al., ICML 2003): predict the class whose complement fits worst.

    A class's complement is the set of documents with at least one class but not this one. Complements are much more
    balanced than the classes themselves, which reduces bias against minority classes. No prior is applied.
    """
    classes = normalize_classes(classes)
    n_classes = len(classes)
    in_complement = elementwise("array_max(member) - member[{i}]", n_classes)
    counts = count_tokens(
        training.withColumn("member", multi_hot_encode("labels", classes)),
        in_complement,
        n_classes,
    )
    complement_model = model_from_counts(counts, classes)
    scorer = replace(
        word_count_scorer(complement_model.table, [complement_model.statistics]),
        bias=[0.0] * n_classes,
    )
    scored = scorer.score(documents).withColumn(
        "scores", elementwise("-scores[{i}]", n_classes)
    )
    return predict(scored, classes).drop("n_tokens", "scores")


def classify_token_presence(
    training: DataFrame, documents: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Classify with Bernoulli naive Bayes, using the presence or absence of each vocabulary token.

    The baseline score, with all tokens absent, is aggregated once over the vocabulary. Each token present in a document
    then adds its log odds, so scoring never has to process absent tokens.
    """
    model = train(deduplicate_tokens(training), classes, allow_empty=True)
    n_classes = len(model.classes)
    class_docs = model.statistics.class_docs
    baseline_expr = elementwise(
        "nvl(sum(log1p(-(counts[{i}] + 0.5D) / ({docs} + 1))), 0D)",
        n_classes,
        docs=class_docs,
    )
    baseline_scores = model.table.rows.agg(baseline_expr).first()[0]
    log_odds = elementwise(
        "ln((counts[{i}] + 0.5D) / ({docs} - counts[{i}] + 0.5D))",
        n_classes,
        docs=class_docs,
    )
    scorer = LinearScorer(
        model.table.select(log_odds.alias("weights"), width=n_classes),
        per_token=[0.0] * n_classes,
        bias=[
            math.fsum(terms)
            for terms in zip(model.statistics.log_priors(), baseline_scores)
        ],
    )
    return predict(scorer.score(deduplicate_tokens(documents)), model.classes).drop(
        "n_tokens", "scores"
    )


def classify_hashed_tokens(
    training: DataFrame, documents: DataFrame, classes: Sequence[str], n_buckets: int
) -> DataFrame:
    """Classify using feature hashing. ``n_buckets`` bounds the model size regardless of the vocabulary size."""
    hashed = hash_tokens("tokens", n_buckets)
    return classify(
        documents.withColumn("tokens", hashed),
        train(training.withColumn("tokens", hashed), classes),
    )


def classify_multi_label(
    training: DataFrame, documents: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return the one-vs-rest ``log_odds`` and an ``assigned`` flag for each document and ``class``."""
    classes = normalize_classes(classes)
    n_classes = len(classes)
    # Each class gets two adjacent flags: positive (the document has the class), then negative.
    flags = flatten(
        transform(
            multi_hot_encode("labels", classes), lambda flag: array(flag, 1 - flag)
        )
    )
    totals = materialize_counts(
        count_tokens(training, flags, 2 * n_classes), 2 * n_classes
    )
    binary_statistics = [
        ModelStatistics(
            ("yes", "no"),
            totals.group_docs[start : start + 2],
            totals.group_tokens[start : start + 2],
            totals.n_docs,
            totals.table.n_rows,
        )
        for start in range(0, 2 * n_classes, 2)
    ]
    scored = word_count_scorer(totals.table, binary_statistics).score(documents)
    log_odds = scored.withColumn(
        "scores", elementwise("scores[2 * {i}] - scores[2 * {i} + 1]", n_classes)
    )
    return (
        explode_by_class(log_odds, classes, log_odds="scores")
        .withColumn("assigned", F.round("log_odds", SCORE_DECIMALS) > 0)
        .drop("n_tokens", "scores")
    )


def classify_topic_tree(
    training: DataFrame, documents: DataFrame, tree: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Predict a ``class``, then a ``topic`` and ``topic_score`` using a model trained only on that class's documents.

    ``tree`` maps each class to its topics. The topic is null if the class has no topics or no training tokens.
    """
    classes = normalize_classes(tree)
    parents = [name for name in classes if tree[name]]
    specs = [
        MemberSpec(tree[parent], has_class("labels", lit(parent))) for parent in parents
    ]
    family = train_family(training, [MemberSpec(classes, lit(True)), *specs])
    family.members[0].require_usable()
    member_by_class = {parents[member - 1]: member for member in family.usable[1:]}
    member_indices = lit([member_by_class.get(name) for name in classes]).cast(
        "array<int>"
    )

    class_df = (
        family.predict(family.score(documents), lit(0))
        .withColumnRenamed("prediction", "class")
        .drop("score")
    )
    topic_df = family.predict(
        class_df, get(member_indices, class_index("class", classes))
    )
    return topic_df.withColumnsRenamed(
        {"prediction": "topic", "score": "topic_score"}
    ).drop("n_tokens", "scores")
