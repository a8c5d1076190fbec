"""End-to-end pipeline: train on one corpus, classify another and report the accuracy.

A run writes all output under its base folder::

    model/        the saved model
    scores/       one score per test document and class
    output/       one prediction line per test document
    evaluation/   the accuracy, as a single-row table
    run/          the run arguments, stage completion markers and output of interrupted attempts

Each stage writes to its own staging folder under ``run/``, which is moved to its final path only on completion. An
interrupted run can therefore be resumed without cleanup, and partial output is never mistaken for complete output.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wordodds.classes import NEWS_CLASSES, normalize_classes
from wordodds.operators.documents import tokenize
from wordodds.operators.evaluation import accuracy, with_report
from wordodds.operators.model import Model, count_by_class
from wordodds.operators.scoring import best_class, class_scores, score
from wordodds.sources.corpus import validate_format, open_corpus
from wordodds.sources.layouts import parse_score_lines
from wordodds.sources.models import load_model, save_counts_as_model
from wordodds.sources.scores import write_predictions, write_scores
from wordodds.sources.text import check_num_files, read_lines
from wordodds.storage import files, scratch

# Output folder for each stage, in execution order.
STAGE_FOLDERS = {
    "model": "model",
    "scores": "scores",
    "predictions": "output",
    "evaluation": "evaluation",
}
SCORES_SCHEMA = "labels string, doc_id string, class string, score double"
EVALUATION_SCHEMA = "correct bigint, total bigint, accuracy double, report string"


@dataclass(frozen=True)
class RunArguments:
    """Run configuration. A malformed corpus line fails the run unless ``set_aside_malformed`` is enabled."""

    train_path: str
    test_path: str
    num_files: int | None = None
    classes: Sequence[str] = NEWS_CLASSES
    input_format: str = "text"
    set_aside_malformed: bool = False

    def __post_init__(self):
        object.__setattr__(self, "classes", normalize_classes(self.classes))
        validate_format(self.input_format)
        check_num_files(self.num_files)


class Run:
    """A new, interrupted or completed pipeline run, stored under a base folder."""

    def __init__(self, spark: SparkSession, base_path: str, arguments: RunArguments):
        self.spark = spark
        self.base = base_path.rstrip("/")
        self.arguments = arguments

    def folder(self, stage: str) -> str:
        """Return the final output path of a stage."""
        return f"{self.base}/{STAGE_FOLDERS[stage]}"

    def execute(self) -> dict[str, bool]:
        """Run the incomplete stages in order, stopping at the first failure. Return whether each stage was reused."""
        self._claim_base()
        writers = (
            self.write_model,
            self.write_scores,
            self.write_predictions,
            self.write_evaluation,
        )
        reused = {
            stage: self._finish(stage, write)
            for stage, write in zip(STAGE_FOLDERS, writers)
        }
        files.touch(self.spark, f"{self.base}/run/complete")
        return reused

    def _claim_base(self) -> None:
        arguments_path = f"{self.base}/run/arguments.json"
        arguments = json.dumps(asdict(self.arguments), sort_keys=True)
        if not files.exists(self.spark, arguments_path):
            if conflicts := set(files.GlobMatches(self.spark, f"{self.base}/*")) & set(
                STAGE_FOLDERS.values()
            ):
                raise FileExistsError(f"{self.base} already holds {sorted(conflicts)}")
            files.write_text(self.spark, arguments_path, arguments)
        elif (
            saved_arguments := files.read_text(self.spark, arguments_path)
        ) != arguments:
            raise ValueError(
                f"the run in {self.base} was started with other arguments: {saved_arguments}"
            )
        elif files.exists(self.spark, f"{self.base}/run/complete"):
            raise FileExistsError(f"the run in {self.base} has already finished")

    def _finish(self, stage: str, write: Callable[[str], None]) -> bool:
        attempts_path = f"{self.base}/run/attempts"
        marker_path = f"{self.base}/run/finished/{stage}"
        reused = files.exists(self.spark, marker_path)
        if not reused:
            attempt_id = f"{stage}-{uuid4().hex}"
            with scratch.scope(self.spark):
                write(f"{attempts_path}/{attempt_id}")
            files.write_text(self.spark, marker_path, attempt_id)
        # The marker is written first, so a retry can complete an attempt interrupted before or during this move.
        files.finish_move(
            self.spark,
            f"{attempts_path}/{files.read_text(self.spark, marker_path)}",
            self.folder(stage),
        )
        return reused

    def _corpus(self, path: str, folder: str) -> AbstractContextManager[DataFrame]:
        quarantine_path = (
            f"{folder}/malformed" if self.arguments.set_aside_malformed else None
        )
        return open_corpus(
            self.spark, path, self.arguments.input_format, quarantine_path
        )

    def write_model(self, folder: str) -> None:
        """First stage: count the training corpus."""
        classes = self.arguments.classes
        with self._corpus(self.arguments.train_path, folder) as training:
            save_counts_as_model(
                count_by_class(tokenize(training), classes), classes, folder
            )

    def compute_scores(self, test: DataFrame) -> DataFrame:
        """Compute the stage 2 output: one score per test document and class."""
        scored = score(tokenize(test), self.model())
        return class_scores(scored, self.arguments.classes).withColumn(
            "doc_id", scored["doc_id"].cast("string")
        )

    def write_scores(self, folder: str) -> None:
        """Stage 2: score the test corpus."""
        with self._corpus(self.arguments.test_path, folder) as test:
            write_scores(self.compute_scores(test), f"{folder}/rows", "parquet")

    def write_predictions(self, folder: str) -> None:
        """Stage 3: write the highest-scoring class for each document."""
        write_predictions(
            best_class(self.scores(), self.arguments.classes),
            folder,
            num_files=self.arguments.num_files,
        )

    def write_evaluation(self, folder: str) -> None:
        """Stage 4: evaluate the saved predictions against their labels."""
        with_report(accuracy(self.predictions())).write.parquet(folder)

    def model(self) -> Model:
        """Load the saved model."""
        return load_model(self.spark, self.folder("model"))

    def scores(self) -> DataFrame:
        """Read the saved scores."""
        return self.spark.read.schema(SCORES_SCHEMA).parquet(
            f"{self.folder('scores')}/rows"
        )

    def predictions(self) -> DataFrame:
        """Read the saved predictions."""
        lines = parse_score_lines(
            read_lines(self.spark, self.folder("predictions")), self.arguments.classes
        )
        return lines.valid.selectExpr(
            "doc_id", "labels", "class AS prediction", "score"
        )

    def evaluation(self) -> DataFrame:
        """Read the saved evaluation: one row of ``correct``, ``total``, ``accuracy`` and ``report``."""
        return self.spark.read.schema(EVALUATION_SCHEMA).parquet(
            self.folder("evaluation")
        )

    def records(self) -> DataFrame:
        """Return the record count per completed ``stage``: term counts, scores, predictions and correct predictions."""
        return (
            self.model()
            .term_counts()
            .selectExpr("'model' AS stage", "count(*) AS records")
            .union(self.scores().selectExpr("'scores'", "count(*)"))
            .union(self.predictions().selectExpr("'predictions'", "count(*)"))
            .union(self.evaluation().selectExpr("'evaluation'", "correct"))
        )


def train_and_evaluate(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    base_path: str,
    num_files: int | None = None,
    **options,
) -> DataFrame:
    """Start or resume the run in ``base_path``, print its report and return its evaluation.

    ``options`` are forwarded to `RunArguments`.
    """
    run = Run(
        spark, base_path, RunArguments(train_path, test_path, num_files, **options)
    )
    run.execute()
    evaluation = run.evaluation()
    print(evaluation.first().report or "No test document could be scored.")
    return evaluation
