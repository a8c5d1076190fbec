"""Model inspection and prediction explanations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, expr, get, lit, rint, sort_array, try_divide

from wordodds.functions.arrays import elementwise
from wordodds.functions.labels import class_names, class_index
from wordodds.functions.scores import (
    MARGIN_DECIMALS,
    SCORE_DECIMALS,
    score_margin,
    argsort_desc,
)
from wordodds.operators.counting import IS_SENTINEL, IS_TOKEN, marked_occurrences
from wordodds.operators.documents import deduplicate_tokens, tokenize
from wordodds.operators.lookup import LookupTable, lookup_join
from wordodds.operators.model import Model, explode_by_class, train
from wordodds.operators.ordering import first_k_per_group, sharded_top_k_per_group
from wordodds.operators.scoring import lookup_counts
from wordodds.storage.scratch import materialize


def _token_rank_order(score_col: str) -> list[Column]:
    # Scaling with rint sorts the same as decimal rounding but is much cheaper, which matters with one row per token.
    return [rint(col(score_col) * 10**SCORE_DECIMALS).desc(), asc("token")]


def top_class_tokens(model: Model, k: int) -> DataFrame:
    """Return the top ``k`` tokens per class by ``log_ratio``: the log-likelihood minus the highest in any other class."""
    with_logliks = model.table.rows.withColumn(
        "logliks", model.statistics.log_likelihoods()
    )
    with_sorted_logliks = with_logliks.withColumn(
        "descending", sort_array("logliks", asc=False)
    )
    log_ratios = (
        explode_by_class(
            with_sorted_logliks, model.classes, n="counts", loglik="logliks"
        )
        .filter("n > 0")
        .select(
            "class",
            "token",
            "n",
            score_margin(col("loglik"), col("descending")).alias("log_ratio"),
        )
    )
    return sharded_top_k_per_group(
        log_ratios, "class", _token_rank_order("log_ratio"), k
    )


def chi_square_tokens(
    documents: DataFrame, classes: Sequence[str], k: int
) -> DataFrame:
    """Return each class's top ``k`` positively associated tokens, ranked by ``chi_square`` on token presence."""
    presence_model = train(deduplicate_tokens(documents), classes, allow_empty=True)
    doc_frequencies = presence_model.with_statistics(
        explode_by_class(
            presence_model.table.rows, presence_model.classes, n="counts"
        ).filter("n > 0")
    )
    # Determinant of the 2x2 contingency table. Decimals keep it exact when products of counts exceed 64 bits.
    determinant = "CAST(n AS DECIMAL(18, 0)) * n_docs - CAST(total AS DECIMAL(18, 0)) * class_docs"
    marginal_product = (
        "double(total) * (n_docs - total) * class_docs * (n_docs - class_docs)"
    )
    token_scores = (
        doc_frequencies.withColumn("excess", expr(f"double({determinant})"))
        .filter("excess > 0")
        .selectExpr(
            "class",
            "token",
            "n AS docs_in_class",
            "total - n AS docs_outside",
            f"n_docs * excess * excess / ({marginal_product}) AS chi_square",
        )
    )
    return sharded_top_k_per_group(
        token_scores, "class", _token_rank_order("chi_square"), k
    )


def with_runner_up(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add the ``prediction``, the ``runner_up`` and the ``margin`` between their scores."""
    names = class_names(classes)
    top_index = get("ranking", 0)
    runner_up_index = get("ranking", 1)
    columns = {
        "prediction": get(names, top_index),
        "runner_up": get(names, runner_up_index),
        "margin": get("scores", top_index) - get("scores", runner_up_index),
    }
    return (
        scored.withColumn("ranking", argsort_desc("scores"))
        .withColumns(columns)
        .drop("ranking")
    )


def lowest_margin_predictions(
    scored: DataFrame, classes: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` documents with the smallest ``margin`` for each predicted class."""
    predictions = with_runner_up(scored, classes).select(
        "prediction",
        "doc_id",
        "runner_up",
        F.round("margin", MARGIN_DECIMALS).alias("margin"),
    )
    lowest_margins = sharded_top_k_per_group(
        predictions, "prediction", ["margin", "doc_id"], k
    )
    return lowest_margins.select("prediction", "place", "doc_id", "runner_up", "margin")


def explain_predictions(corpus: DataFrame, model: Model, k: int) -> DataFrame:
    """Return each document's top ``k`` tokens by ``contribution`` to the prediction's margin over the runner-up."""
    model.statistics.require_usable()
    terms = materialize(lookup_counts(tokenize(corpus.select("doc_id", "body")), model))
    terms = terms.withColumn("logliks", model.statistics.log_likelihoods())
    scores = elementwise(
        "{prior} + sum(tf * logliks[{i}])",
        len(model.classes),
        prior=model.statistics.log_priors(),
    )
    predictions = with_runner_up(
        terms.groupBy("doc_id").agg(scores.alias("scores")), model.classes
    ).select(
        "doc_id",
        "prediction",
        "runner_up",
        class_index("prediction", model.classes).alias("first"),
        class_index("runner_up", model.classes).alias("second"),
    )
    contribution = expr("tf * (logliks[first] - logliks[second])")
    contributions = terms.join(predictions, "doc_id").withColumn(
        "contribution", contribution
    )
    top_contributions = first_k_per_group(
        contributions, ["doc_id"], _token_rank_order("contribution"), k
    )
    return top_contributions.select(
        "doc_id", "place", "prediction", "runner_up", "token", "contribution"
    )


def vocabulary(model: Model) -> LookupTable:
    """Return a lookup table of the model's tokens with ``is_known`` set to true."""
    return model.table.select(lit(True).alias("is_known"), width=1)


def unseen_token_rates(documents: DataFrame, model: Model, by: str) -> DataFrame:
    """Compute out-of-vocabulary token counts and rates, grouped by ``by``."""
    # Aggregate each document to a sentinel row, one row per unseen token, and one null-token row for all known tokens.
    doc_token_counts = (
        lookup_join(
            documents.select(by, "doc_id", "tokens"),
            vocabulary(model),
            marked_occurrences,
        )
        .withColumn("token", expr("if(is_known, NULL, token)"))
        .groupBy(by, "doc_id", "token")
        .count()
    )
    doc_window = "OVER (PARTITION BY doc_id)"
    only_unseen = f"{IS_SENTINEL} AND count(*) {doc_window} > 1 AND count(token) {doc_window} = count(*) {doc_window}"
    return (
        doc_token_counts.withColumn("only_unseen", expr(only_unseen))
        .groupBy(by)
        .agg(
            expr(f"count_if({IS_SENTINEL}) AS n_docs"),
            expr(f"sum(if({IS_SENTINEL}, 0, count)) AS n_tokens"),
            expr(f"sum(if({IS_TOKEN}, count, 0)) AS unseen_tokens"),
            expr(f"count(DISTINCT if({IS_TOKEN}, token, NULL)) AS distinct_unseen"),
            expr("count_if(only_unseen) AS all_unseen_docs"),
        )
        .withColumn("unseen_rate", try_divide("unseen_tokens", "n_tokens"))
    )
