"""End-to-end pipeline that passes data between stages as text files, so each stage can be inspected or replaced.

Layout of the base folder::

    counts/         count lines                    counters/      the class and corpus totals
    token_scores/   a line per token and class     scores/        a line per document and class
    predictions/    a line per document            malformed/     corpus lines without a tab, if any

The token scores are many times the size of the corpus, so they are gzip-compressed and use short document IDs, which
repeat on every line. If token scores are not needed, `full_run` is far cheaper.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit, substring_index

from wordodds.classes import NEWS_CLASSES, normalize_classes
from wordodds.functions.labels import has_class
from wordodds.operators.evaluation import accuracy, with_report
from wordodds.operators.model import ModelStatistics
from wordodds.operators.saved_scores import sum_token_scores
from wordodds.operators.scoring import best_class
from wordodds.plans import saved_runs, stages
from wordodds.settings import default_settings
from wordodds.sources.corpus import open_corpus
from wordodds.sources.layouts import (
    ParsedLines,
    aggregate_score_lines,
    parse_count_lines,
    parse_score_lines,
)
from wordodds.sources.models import read_counters
from wordodds.sources.scores import write_predictions, write_scores
from wordodds.sources.text import read_lines
from wordodds.storage import files, scratch
from wordodds.storage.local import create_local_dataframe

SCORE_STAGES = ("token_scores", "scores", "predictions")
# Clean up shuffle files eagerly: no stage reuses another's, and they would otherwise remain until the next GC.
EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _read_score_lines(
    spark: SparkSession, folder: str, classes: Sequence[str]
) -> ParsedLines:
    return parse_score_lines(read_lines(spark, folder).select("line"), classes)


def _read_aggregated_score_lines(
    spark: SparkSession, folder: str, classes: Sequence[str]
) -> ParsedLines:
    return parse_score_lines(aggregate_score_lines(read_lines(spark, folder)), classes)


def _score_tokens(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    base: str,
    num_files: int | None,
    classes: Sequence[str],
) -> ModelStatistics:
    """Run the training and token scoring stages. Return the model statistics loaded from the saved counters."""
    with scratch.scope(spark):
        with open_corpus(
            spark, train_path, set_aside=f"{base}/malformed/train"
        ) as training:
            stages.save_term_counts(
                training, base, classes, num_files, counters_format="text"
            )
        model = saved_runs.load_text_model(
            f"{base}/counts", read_counters(spark, f"{base}/counters"), base, classes
        )
        with open_corpus(spark, test_path, set_aside=f"{base}/malformed/test") as test:
            # Drop the file name from the ID: the task and the row's position within it are already unique.
            short_id_docs = test.withColumn(
                "doc_id", substring_index("doc_id", ":", -2)
            )
            stages.save_token_score_lines(
                short_id_docs, model, f"{base}/token_scores", num_files
            )
    return model.statistics


def _read_token_sums(
    spark: SparkSession, base: str, classes: Sequence[str]
) -> DataFrame:
    """Scan the saved token scores once and materialize ``n_lines`` and ``score_sum`` per document and class."""
    with _read_aggregated_score_lines(
        spark, f"{base}/token_scores", classes
    ).screened() as aggregated:
        return scratch.write_table(
            aggregated.drop("score"),
            scratch.new_application_scratch_path(spark, "token_sums"),
        )


def _score_documents(
    token_sums: DataFrame, base: str, num_files: int | None, statistics: ModelStatistics
) -> Row:
    """Run the document scoring and prediction stages. Return the evaluation row."""
    spark = token_sums.sparkSession
    classes = statistics.classes
    token_scores = token_sums.withColumnRenamed("score_sum", "score")
    write_scores(
        sum_token_scores(token_scores, statistics),
        f"{base}/scores",
        num_files=num_files,
    )
    with _read_score_lines(spark, f"{base}/scores", classes).screened() as scores:
        write_predictions(
            best_class(scores, classes), f"{base}/predictions", num_files=num_files
        )
    with _read_score_lines(
        spark, f"{base}/predictions", classes
    ).screened() as predictions:
        return with_report(
            accuracy(predictions.withColumnRenamed("class", "prediction"))
        ).first()


def run_text_pipeline(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    base: str,
    num_files: int | None = None,
    classes: Sequence[str] = NEWS_CLASSES,
) -> DataFrame:
    """Run the stages in order, each reading the saved output of upstream stages, and print the report.

    Return the saved token scores aggregated per document and class, for reuse by `summarize_stages`. The backing table
    is available until the application ends.
    """
    classes = normalize_classes(classes)
    with default_settings(spark, EAGER_SHUFFLE_CLEANUP_CONF):
        statistics = _score_tokens(
            spark, train_path, test_path, base, num_files, classes
        )
        token_sums = _read_token_sums(spark, base, classes)
        evaluation = _score_documents(token_sums, base, num_files, statistics)
    print(evaluation.report or "No test document could be scored.")
    return token_sums


def summarize_stages(
    spark: SparkSession,
    base: str,
    classes: Sequence[str] = NEWS_CLASSES,
    token_sums: DataFrame | None = None,
) -> DataFrame:
    """Summarize the saved output per ``stage`` and ``class``.

    Return ``n_files``, ``n_lines``, ``n_keys`` (distinct tokens or documents), ``value_sum`` (sum of counts or scores)
    and ``n_matching`` (lines whose labels contain the class; null for the counts stage). Pass the ``token_sums``
    returned by `run_text_pipeline` to avoid rescanning the token scores, which make up most of the output.
    """
    counts = parse_count_lines(read_lines(spark, f"{base}/counts"), classes).valid
    fields = (
        "class",
        "token AS key",
        "1L AS n_lines",
        "double(n) AS value",
        "false AS matches",
    )
    stage_dfs = [counts.selectExpr("'counts' AS stage", *fields)]
    for stage in SCORE_STAGES:
        reuse_sums = stage == "token_scores" and token_sums is not None
        lines = (
            token_sums
            if reuse_sums
            else _read_aggregated_score_lines(spark, f"{base}/{stage}", classes).valid
        )
        matches = has_class("labels", "class")
        stage_dfs.append(
            lines.select(lit(stage), "class", "doc_id", "n_lines", "score_sum", matches)
        )
    totals = (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("stage", "class")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count_distinct("key").alias("n_keys"),
            F.sum("value").alias("value_sum"),
            expr("sum(if(matches, n_lines, 0)) AS n_matching"),
        )
    )
    n_files = {
        stage: len(files.GlobMatches(spark, f"{base}/{stage}/part-*"))
        for stage in ("counts", *SCORE_STAGES)
    }
    rows = [
        (stage, name, count) for stage, count in n_files.items() for name in classes
    ]
    summary = create_local_dataframe(
        spark, rows, "stage string, class string, n_files int"
    )
    summary = summary.join(totals, ["stage", "class"], "left")
    return summary.fillna(0).withColumn(
        "n_matching", expr("if(stage = 'counts', NULL, n_matching)")
    )
