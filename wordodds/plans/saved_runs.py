"""Jobs that load or post-process the text output of earlier runs.

Each job reads a folder of text files and writes any invalid lines to ``rejected`` under its output folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordodds.classes import NEWS_CLASSES, normalize_classes
from wordodds.operators.model import Model
from wordodds.operators.saved_models import (
    model_from_saved,
    statistics_from_counters,
    aggregate_saved_counts,
)
from wordodds.operators.saved_scores import run_accuracy, sum_token_scores
from wordodds.operators.scoring import best_class
from wordodds.sources.layouts import parse_score_lines
from wordodds.sources.models import read_count_lines
from wordodds.sources.scores import read_runs, write_predictions, write_scores
from wordodds.sources.text import read_lines
from wordodds.storage.scratch import materialize, write_table

COUNTS_SCHEMA = "model_name string, class string, token string, n bigint"
SCORES_SCHEMA = "run_name string, file_name string, labels string, doc_id string, class string, score double"


def load_counts(
    spark: SparkSession, path: str, output: str, classes: Sequence[str] = NEWS_CLASSES
) -> DataFrame:
    """Load count lines into the ``counts`` table, with one positive sum per model, class and token."""
    with read_count_lines(spark, path, classes).screened(f"{output}/rejected") as lines:
        aggregate_saved_counts(lines).write.parquet(f"{output}/counts")
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{output}/counts")


def load_scores(
    spark: SparkSession, path: str, output: str, classes: Sequence[str] = NEWS_CLASSES
) -> DataFrame:
    """Load score or prediction lines into the ``scores`` table, one row per valid line."""
    with read_runs(spark, path, classes).screened(f"{output}/rejected") as scores:
        scores.write.parquet(f"{output}/scores")
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{output}/scores")


def load_text_model(
    path: str, counters: DataFrame, output: str, classes: Sequence[str] = NEWS_CLASSES
) -> Model:
    """Load a single model from its count lines and counters. Raise an error if it is unusable for scoring."""
    classes = normalize_classes(classes)
    with read_count_lines(counters.sparkSession, path, classes).screened(
        f"{output}/rejected"
    ) as counts:
        return model_from_saved(counts, counters, classes)


def aggregate_token_scores(
    path: str,
    counters: DataFrame,
    output: str,
    classes: Sequence[str] = NEWS_CLASSES,
    num_files: int | None = None,
) -> DataFrame:
    """Sum saved token scores into document scores, add the priors from ``counters`` and write to ``scores``."""
    statistics = statistics_from_counters(counters, normalize_classes(classes))
    with parse_score_lines(read_lines(counters.sparkSession, path), classes).screened(
        f"{output}/rejected"
    ) as lines:
        scores = materialize(sum_token_scores(lines.drop("file_name"), statistics))
    write_scores(scores, f"{output}/scores", num_files=num_files)
    return scores


def predict_from_saved_scores(
    spark: SparkSession,
    path: str,
    output: str,
    classes: Sequence[str] = NEWS_CLASSES,
    num_files: int | None = None,
) -> DataFrame:
    """Select each document's highest-scoring class from saved scores and write to ``predictions``, per run."""
    with read_runs(spark, path, classes).screened(f"{output}/rejected") as scores:
        predictions = materialize(best_class(scores.drop("file_name"), classes))
    write_predictions(predictions, f"{output}/predictions", num_files=num_files)
    return predictions


def evaluate_predictions(
    spark: SparkSession, path: str, output: str, classes: Sequence[str] = NEWS_CLASSES
) -> DataFrame:
    """Write each run's accuracy to the ``evaluation`` table and print its report."""
    lines = read_runs(spark, path, classes)
    rejected = write_table(lines.rejected, f"{output}/rejected")
    evaluation = write_table(
        run_accuracy(lines.valid, rejected), f"{output}/evaluation"
    )
    for run_name, report in sorted(evaluation.select("run_name", "report").collect()):
        print(f"{run_name}: {report or 'no valid predictions'}")
    return evaluation
