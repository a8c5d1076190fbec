"""Approximate statistics based on fixed-memory sketches or sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from wordodds.functions.arrays import elementwise, lit_array
from wordodds.functions.labels import extract_classes, multi_hot_encode
from wordodds.operators.documents import occurrences, tokenize
from wordodds.operators.evaluation import mark_correct
from wordodds.operators.lookup import lookup_join, materialize_with_metrics
from wordodds.operators.model import Model, explode_by_class
from wordodds.operators.ordering import merge_shard
from wordodds.operators.scoring import classify
from wordodds.storage.local import create_local_dataframe
from wordodds.storage.scratch import materialize, materialize_with_totals

# The scope that covers every document.
ALL_DOCUMENTS = "ALL"


def estimate_vocabulary(
    documents: DataFrame, classes: Sequence[str], log2_entries: int = 14
) -> DataFrame:
    """Return the exact ``n_tokens`` and a ``vocab_estimate`` per ``scope``: each class, and all documents.

    Theta sketches keep the ``2 ** log2_entries`` smallest token hashes; the default has a standard error of 0.8%. Their
    union depends only on the set of tokens, not on duplicates or input order.
    """
    # Each token goes into one sketch, keyed by its document's class combination. A scope is a union of combinations.
    scopes = concat_ws(
        " ", lit(ALL_DOCUMENTS), extract_classes("labels", classes)
    ).alias("scopes")
    partial_sketches = (
        occurrences(documents.select(scopes, "tokens"))
        .select("*", merge_shard())
        .groupBy("scopes", "shard")
        .agg(
            expr("count(*) AS n_tokens"),
            theta_sketch_agg("token", log2_entries).alias("sketch"),
        )
    )
    all_scopes = create_local_dataframe(
        documents.sparkSession,
        [(scope,) for scope in (*classes, ALL_DOCUMENTS)],
        "scope string",
    )
    return (
        partial_sketches.selectExpr(
            "explode(split(scopes, ' ')) AS scope", "n_tokens", "sketch"
        )
        .unionByName(all_scopes, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            expr("nvl(sum(n_tokens), 0) AS n_tokens"),
            theta_sketch_estimate(theta_union_agg("sketch", log2_entries)).alias(
                "vocab_estimate"
            ),
        )
    )


def frequent_tokens(
    documents: DataFrame, classes: Sequence[str], min_support: float = 0.001
) -> DataFrame:
    """Return every token with at least ``min_support`` of a class's ``class_tokens``, and none below half of that.

    ``n_estimate`` comes from a frequent-items sketch, with an error of at most ``min_support / 4`` of ``class_tokens``.
    """
    # The sketch's error is at most 3.5 * occurrences / slots, and it has a third more slots than tracked items.
    max_items_tracked = math.ceil(3.5 * 0.75 / (min_support / 4))
    cutoff = 0.75 * min_support
    token_occurrences = occurrences(
        documents.select(extract_classes("labels", classes).alias("classes"), "tokens")
    )
    return (
        token_occurrences.select(
            explode("classes").alias("class"), "token", merge_shard()
        )
        .groupBy("class", "shard")
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k_accumulate(token, {max_items_tracked}) AS sketch"),
        )
        .groupBy("class")
        .agg(
            expr("sum(n) AS class_tokens"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "class",
            "class_tokens",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}))",
        )
        .filter(f"count >= {cutoff!r}D * class_tokens")
        .selectExpr("class", "item AS token", "class_tokens", "count AS n_estimate")
    )


def _sketch_cells(depth: int, sketch_width: int) -> Column:
    """Return the count-min sketch cells that ``token`` hashes to, one per sketch row."""
    return elementwise(
        f"{{i}} * {sketch_width}L + pmod(xxhash64({{i}}, token), {sketch_width})", depth
    )


def estimate_term_counts(
    training: DataFrame,
    documents: DataFrame,
    classes: Sequence[str],
    relative_error: float = 1e-5,
    failure_rate: float = 0.005,
    depth: int = 3,
) -> DataFrame:
    """Return ``n_estimate`` per class and distinct token of ``documents``, from a count-min sketch of ``training``.

    The sketch never underestimates, and overestimates by more than ``relative_error * class_tokens`` with probability
    at most ``failure_rate``. It is stored as a table with a bounded number of cells and queried with joins.
    """
    width = len(classes)
    cells = explode(
        _sketch_cells(depth, math.ceil(failure_rate ** (-1 / depth) / relative_error))
    ).alias("cell")
    sketch, totals = materialize_with_metrics(
        occurrences(
            training.select(
                multi_hot_encode("labels", classes).alias("member"), "tokens"
            )
        )
        .select("member", cells)
        .groupBy("cell")
        .agg(elementwise("sum(member[{i}])", width).alias("counts")),
        "cell",
        width,
        class_tokens=elementwise(f"nvl(sum(counts[{{i}}]), 0) DIV {depth}", width),
    )
    query_tokens = materialize(occurrences(documents.select("tokens")).distinct())
    estimates = (
        lookup_join(query_tokens, sketch, lambda tokens: tokens.select("token", cells))
        .groupBy("token")
        .agg(elementwise("min(nvl(counts[{i}], 0))", width).alias("estimates"))
        .withColumn("totals", lit_array(totals["class_tokens"]))
    )
    return explode_by_class(
        estimates, classes, class_tokens="totals", n_estimate="estimates"
    ).select("class", "token", "class_tokens", "n_estimate")


def margin_quantiles(
    predictions: DataFrame, percentiles: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles (``pct``) of the ``margin`` between the two highest scores, per ``prediction``."""
    quantiles = lit_array([percentile / 100 for percentile in percentiles])
    return (
        predictions.withColumn("descending", sort_array("scores", asc=False))
        .withColumn("margin", expr("descending[0] - get(descending, 1)"))
        .groupBy("prediction")
        .agg(
            count("*").alias("n_docs"),
            percentile_approx("margin", quantiles, round(1 / rank_error)).alias(
                "values"
            ),
        )
        .select(
            "*",
            inline(arrays_zip(lit_array(percentiles), "values")).alias("pct", "margin"),
        )
        .selectExpr("prediction", "int(pct) AS pct", "n_docs", "margin")
    )


def sampled_accuracy(
    corpus: DataFrame, model: Model, fraction: float, seed: int = 0
) -> DataFrame:
    """Classify a random ``fraction`` of a corpus and add the sample's overall ``accuracy_estimate`` to every row.

    Documents are sampled by a hash of their ID, so a seed gives the same sample regardless of partitioning.
    """
    uniform_hash = pmod(xxhash64(lit(seed), "doc_id"), 2**32) / 2**32
    evaluated, totals = materialize_with_totals(
        mark_correct(classify(tokenize(corpus.filter(uniform_hash < fraction)), model)),
        accuracy=expr("try_divide(count_if(is_correct), count(*))"),
    )
    return evaluated.withColumn(
        "accuracy_estimate", lit(totals["accuracy"]).cast("double")
    )
