"""Document-level operators on a corpus. None of them shuffles text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr, size, sort_array

from wordodds.functions.labels import extract_classes
from wordodds.functions.text import tokens


def tokenize(corpus: DataFrame) -> DataFrame:
    """Tokenize ``body`` into ``tokens`` and drop ``body``."""
    return corpus.withColumn("tokens", tokens("body")).drop("body")


def deduplicate_tokens(documents: DataFrame) -> DataFrame:
    """Deduplicate tokens within each document, so that token counts become document frequencies."""
    return documents.withColumn("tokens", array_distinct("tokens"))


def occurrences(documents: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per ``token`` occurrence."""
    # With a plain explode, Spark infers a filter on the array size, which would tokenize every body a second time.
    return (
        documents.selectExpr("*", "explode_outer(tokens) AS token")
        .drop("tokens")
        .filter("token IS NOT NULL")
    )


def term_frequencies(documents: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per distinct ``token``, with its term frequency in the document as ``tf``.

    Frequencies are computed as run lengths in each document's sorted tokens, which avoids a shuffle.
    """
    run_boundaries = "filter(sequence(0, size(tokens)), i -> i = 0 OR NOT get(tokens, i - 1) <=> get(tokens, i))"
    runs = "arrays_zip(array_distinct(tokens), slice(edges, 1, size(edges) - 1), slice(edges, 2, size(edges)))"
    return (
        documents.withColumn("tokens", sort_array("tokens"))
        .selectExpr("*", f"{run_boundaries} AS edges")
        .selectExpr("*", f"inline({runs}) AS (token, run_start, run_end)")
        .selectExpr(
            "* EXCEPT (tokens, edges, run_start, run_end)",
            "bigint(run_end - run_start) AS tf",
        )
    )


def assign_classes(corpus: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return one row per document and labelled class: ``doc_id``, ``class`` and the document's ``n_classes``."""
    return (
        corpus.select("doc_id", extract_classes("labels", classes).alias("classes"))
        .selectExpr(
            "doc_id", "explode_outer(classes) AS class", "size(classes) AS n_classes"
        )
        .filter("class IS NOT NULL")
    )


def profile_lines(
    lines: DataFrame, classes: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute data quality counts grouped by ``by``, including lines that would fail a run, go unscored or have no class.

    ``lines`` has ``labels`` and ``body`` columns, both null for malformed lines.
    """
    line_stats = lines.select(
        *by,
        "labels",
        size(extract_classes("labels", classes)).alias("n_classes"),
        size(tokens("body")).alias("n_tokens"),
    )
    return line_stats.groupBy(*by).agg(
        expr("count(*) AS n_lines"),
        expr("count_if(labels IS NULL) AS malformed"),
        expr("count_if(labels = '') AS unlabelled"),
        expr("count_if(labels <> '' AND n_classes = 0) AS classless"),
        expr("count_if(n_classes > 1) AS multi_class"),
        expr("count_if(labels IS NOT NULL AND n_tokens = 0) AS tokenless"),
        expr("bigint(max(n_tokens)) AS max_tokens"),
    )
