"""Learn from unlabelled documents by refining soft labels with expectation-maximization (EM).

Every iteration materializes its result, so query plans stay short and a lost executor costs at most one iteration's
work. An iteration's tables are deleted once the next iteration has written its own.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    get,
    lit,
    log,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from wordodds.functions.arrays import elementwise, lit_array
from wordodds.functions.labels import extract_classes, is_labelled
from wordodds.functions.scores import SCORE_DECIMALS, argmax, softmax
from wordodds.operators.counting import (
    MaterializedCounts,
    merge_counts,
    count_tokens,
    materialize_counts,
)
from wordodds.operators.documents import deduplicate_tokens, occurrences
from wordodds.operators.lookup import LookupTable, broadcast_limit, skew_split_join
from wordodds.operators.model import Model, NotConvergedError, model_from_counts, train
from wordodds.operators.ordering import sharded_top_k_per_group
from wordodds.operators.scoring import score
from wordodds.storage.scratch import (
    IterationScratchSpace,
    materialize,
    materialize_with_totals,
)

# Additive smoothing applied to every token's count in every cluster.
CLUSTER_PSEUDO_COUNT = 0.3
# All documents are updated simultaneously, so two similar ones could swap clusters indefinitely. After this many
# iterations, the step size is halved to damp the oscillation.
FULL_STEPS = 6
# Broadcasts accumulate across iterations, so each may use only this fraction of the broadcast limit.
ITERATION_BROADCAST_SHARE = 1 / 16


def _compute_soft_counts(unlabelled: DataFrame, model: Model) -> DataFrame:
    """Count tokens weighted by class probability. ``total`` is 0 because the model's totals already include them."""
    posteriors = score(unlabelled, model).select(
        "doc_id", softmax("scores").alias("belief")
    )
    counts = count_tokens(
        unlabelled.join(posteriors, "doc_id"), col("belief"), len(model.classes)
    )
    return counts.withColumn("total", lit(0))


def train_with_unlabelled(
    documents: DataFrame, classes: Sequence[str], iterations: int = 5
) -> Model:
    """Train a semi-supervised model on labelled and unlabelled documents (Nigam et al., Machine Learning 39, 2000).

    In each iteration, unlabelled documents count towards every class, weighted by the previous model's probabilities.
    They are included in the document total and the vocabulary from the start, so those do not change. The counts are
    fractional, so the model can be used for scoring but cannot be saved.
    """
    initial_model = train(documents, classes)
    if iterations < 1:
        return initial_model
    width = len(initial_model.classes)
    unlabelled = materialize(
        documents.filter(~is_labelled("labels")).select("doc_id", "tokens")
    )
    # Until the last iteration, counts are needed only for tokens that occur in the unlabelled documents.
    unlabelled_vocab = occurrences(unlabelled.select("tokens")).distinct()
    base_counts = materialize_counts(
        initial_model.table.rows.join(unlabelled_vocab, "token", "left_semi"), width
    )
    soft_counts = _compute_soft_counts(
        unlabelled, Model(base_counts.table, initial_model.statistics)
    )
    scratch_space = IterationScratchSpace(documents.sparkSession)
    for _ in range(iterations - 1):
        with scratch_space.step():
            merged_counts = materialize_counts(
                merge_counts(base_counts.table.rows.unionByName(soft_counts), width),
                width,
            )
            statistics = replace(
                initial_model.statistics,
                class_docs=np.add(
                    initial_model.statistics.class_docs, merged_counts.group_docs
                ),
                class_tokens=np.subtract(
                    initial_model.statistics.class_tokens, base_counts.group_tokens
                )
                + merged_counts.group_tokens,
            )
            soft_counts = _compute_soft_counts(
                unlabelled, Model(merged_counts.table, statistics)
            )
    return model_from_counts(
        initial_model.counts_plus(soft_counts), initial_model.classes
    )


def _rare_token_threshold(table: LookupTable) -> int:
    """Return the ``total`` above which all tokens fit in one iteration's broadcast, or 0 if the whole table fits."""
    remaining_bytes = ITERATION_BROADCAST_SHARE * broadcast_limit(
        table.rows.sparkSession
    )
    # Safe to collect: N occurrences give fewer than sqrt(2 N) distinct totals.
    bytes_by_total = (
        table.rows.groupBy("total")
        .agg(F.sum(expr("2L * octet_length(token)") + table.value_bytes))
        .collect()
    )
    for total, size_bytes in sorted(bytes_by_total, reverse=True):
        remaining_bytes -= size_bytes
        if remaining_bytes < 0:
            return total
    return 0


def _with_counts(df: DataFrame, table: LookupTable, rare_threshold: int) -> DataFrame:
    """Join each ``token`` to its counts, broadcasting only tokens whose total exceeds ``rare_threshold``."""
    if not rare_threshold:
        return df.join(broadcast(table.rows), "token", "left")
    return skew_split_join(df, table, table.rows.filter(col("total") > rare_threshold))


@contextmanager
def _cache_by_doc_id(texts: DataFrame) -> Iterator[DataFrame]:
    """Cache a materialized table partitioned and sorted by ``doc_id``, so that joins shuffle only the other side."""
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions()
    )
    cached = (
        texts.repartition(n_partitions, "doc_id")
        .sortWithinPartitions("doc_id")
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def _update_responsibilities(
    assigned_docs: DataFrame,
    mixture: MaterializedCounts,
    rare_threshold: int,
    n_clusters: int,
    step: float,
) -> DataFrame:
    """Move each document's responsibilities (``belief``) towards its leave-one-out posterior by the fraction ``step``.

    The document must be left out of the mixture, or its own rare tokens would keep it in its initial cluster.
    """
    smoothing = CLUSTER_PSEUDO_COUNT * mixture.table.n_rows
    doc_weight = "belief[{i}]"
    scores = elementwise(
        f"ln({{docs}} - {doc_weight} + 1) + sums[{{i}}] - n_tokens * ln({{tokens}} - n_tokens * {doc_weight} + {smoothing!r}D)",
        n_clusters,
        docs=mixture.group_docs,
        tokens=mixture.group_tokens,
    )
    return (
        _with_counts(
            occurrences(assigned_docs.select("doc_id", "belief", "tokens")),
            mixture.table,
            rare_threshold,
        )
        .groupBy("doc_id")
        .agg(
            expr("count(*) AS n_tokens"),
            elementwise(
                f"sum(ln(counts[{{i}}] - {doc_weight} + {CLUSTER_PSEUDO_COUNT}D))",
                n_clusters,
            ).alias("sums"),
            elementwise(f"first({doc_weight})", n_clusters).alias("belief"),
        )
        .withColumn("scores", scores)
        .select("doc_id", "belief", softmax("scores").alias("target"))
        .select(
            "doc_id",
            (argmax("belief") != argmax("target")).alias("wants_to_move"),
            elementwise(
                f"{1 - step!r}D * {doc_weight} + {step!r}D * target[{{i}}]", n_clusters
            ).alias("belief"),
        )
    )


def _top_cluster_tokens(
    mixture: MaterializedCounts, n_clusters: int, n_top_tokens: int
) -> list[list[str]]:
    """Return the tokens that contribute most to each cluster's KL divergence from the overall token distribution."""
    expected = (
        col("total")
        * get(lit_array(mixture.group_tokens), "cluster")
        / float(sum(mixture.group_tokens))
    )
    relevance = F.round(col("n") * log(col("n") / expected), SCORE_DECIMALS)
    tokens = mixture.table.rows.select(
        "token", "total", posexplode("counts").alias("cluster", "n")
    ).filter("n >= 0.5")
    top_tokens = sharded_top_k_per_group(
        tokens, "cluster", [relevance.desc(), "token"], n_top_tokens
    )
    ranked = sorted(top_tokens.select("cluster", "place", "token").collect())
    return [
        [row.token for row in ranked if row.cluster == cluster]
        for cluster in range(n_clusters)
    ]


def cluster_unlabelled_documents(
    documents: DataFrame,
    classes: Sequence[str],
    n_clusters: int = 6,
    max_iterations: int = 300,
    tolerance: float = 0.02,
    n_top_tokens: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Fit a multinomial mixture model to the documents in none of ``classes``, to propose new classes.

    Assigns each such document with tokens its most likely ``cluster``, with that cluster's ``probability``, size
    (``cluster_docs``) and ``top_tokens``. Tokens are deduplicated per document, so that repeated words do not dominate.
    The fit converges once at most ``tolerance`` of the documents fit another cluster better than their own. Raises
    `NotConvergedError` if it does not converge within ``max_iterations``.

    Each iteration broadcasts only the counts of the most frequent tokens, up to a fixed size. The other counts and the
    documents' probabilities grow with the corpus, and stay on the executors.
    """
    unlabelled = deduplicate_tokens(
        documents.filter(size(extract_classes("labels", classes)) == 0)
    )
    with _cache_by_doc_id(
        materialize(unlabelled.select("doc_id", "tokens")).filter("size(tokens) > 0")
    ) as texts:
        assigned_docs = texts.withColumn(
            "cluster", pmod(xxhash64(lit(seed), "doc_id"), n_clusters)
        )
        assigned_docs = assigned_docs.withColumn(
            "belief", elementwise("double(cluster = {i})", n_clusters)
        )
        mixture = materialize_counts(
            count_tokens(assigned_docs, col("belief"), n_clusters), n_clusters
        )
        rare_threshold = _rare_token_threshold(mixture.table)
        scratch_space = IterationScratchSpace(documents.sparkSession)
        for iteration in range(max_iterations):
            with scratch_space.step():
                updated = _update_responsibilities(
                    assigned_docs,
                    mixture,
                    rare_threshold,
                    n_clusters,
                    step=1.0 if iteration < FULL_STEPS else 0.5,
                )
                responsibilities, totals = materialize_with_totals(
                    updated.withColumn("cluster", argmax("belief")),
                    moved=count_if("wants_to_move"),
                    sizes=elementwise("count_if(cluster = {i})", n_clusters),
                )
                assigned_docs = texts.join(responsibilities.hint("merge"), "doc_id")
                mixture = materialize_counts(
                    count_tokens(assigned_docs, col("belief"), n_clusters), n_clusters
                )
            if totals["moved"] <= tolerance * mixture.n_docs:
                break
        else:
            raise NotConvergedError(
                f"over {tolerance:.1%} of the documents still move after {max_iterations} iterations"
            )
    top_tokens = lit(_top_cluster_tokens(mixture, n_clusters, n_top_tokens)).cast(
        "array<array<string>>"
    )
    return responsibilities.select(
        "doc_id",
        "cluster",
        get("belief", "cluster").alias("probability"),
        get(lit_array(totals["sizes"]), "cluster").alias("cluster_docs"),
        get(top_tokens, "cluster").alias("top_tokens"),
    )
