"""Command-line interface. Master, memory and other settings come from ``spark-submit`` or the Spark configuration."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from wordodds.classes import NEWS_CLASSES
from wordodds.operators.model import Model
from wordodds.plans import saved_runs, stages
from wordodds.plans.full_run import train_and_evaluate
from wordodds.plans.ingest import ingest_corpus
from wordodds.plans.maintenance import add_documents
from wordodds.plans.text_run import run_text_pipeline
from wordodds.queries.catalog import discover_jobs
from wordodds.sources.corpus import FILE_FORMATS, open_corpus, read_corpus
from wordodds.sources.models import ModelStore, load_model, read_counters
from wordodds.streaming.label_check import DelayedLabelCheck
from wordodds.streaming.monitoring import DailyClassReport, FeedClassifier, UnseenTokens
from wordodds.streaming.runner import read_line_stream, read_feed, read_label_changes
from wordodds.streaming.training import ContinuousTraining

FEED_JOBS = {
    "classify": FeedClassifier,
    "daily-report": DailyClassReport,
    "unseen-tokens": UnseenTokens,
}

ARGUMENTS = {
    "train": {"help": "training corpus: a file or a folder"},
    "test": {"help": "test corpus: a file or a folder"},
    "corpus": {"help": "a corpus file or a folder of them"},
    "model": {"help": "folder of a saved model or of a model store"},
    "store": {"help": "folder of a model store, which is started if need be"},
    "batch": {
        "help": "name of this batch; a name that was applied before is skipped, or refused if its rows differ"
    },
    "saved": {
        "help": "folder of saved text lines, or a folder of run_name=NAME or model_name=NAME folders"
    },
    "counts": {"help": "folder of one model's count lines"},
    "counters": {
        "help": "folder of that model's counter names and amounts, as text or Parquet"
    },
    "feed": {"help": "folder in which Parquet files of stories arrive"},
    "changes": {"help": "folder in which Parquet files of label changes arrive"},
    "feed_job": {"choices": FEED_JOBS},
    "job": {
        "choices": discover_jobs(),
        "metavar": "job",
        "help": "one of the jobs below",
    },
    "tables": {"help": "folder of Parquet tables"},
    "output": {"help": "folder for everything that the command writes"},
    "num_files": {
        "nargs": "?",
        "type": int,
        "help": "number of output files (default: one per task)",
    },
    "--num-files": {
        "type": int,
        "help": "number of output files (default: one per task)",
    },
    "--classes": {
        "nargs": "+",
        "default": NEWS_CLASSES,
        "help": f"class names (default: {' '.join(NEWS_CLASSES)})",
    },
    "--input-format": {"choices": FILE_FORMATS, "default": "text"},
    "--output-format": {"choices": FILE_FORMATS, "default": "text"},
    "--set-aside-malformed": {
        "action": "store_true",
        "help": "do not fail on lines without a tab",
    },
    "--line-numbers": {
        "action": "store_true",
        "help": "name documents by file and line, which copies the corpus once",
    },
    "--interval": {
        "help": "keep running, with a batch this often, such as '5 minutes' (default: catch up and stop)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files in one batch (default: all that have arrived)",
    },
}
INPUT_ARGS = ("--input-format", "--set-aside-malformed")
TEXT_MODEL_ARGS = ("counts", "counters", "--classes")
STREAMING_ARGS = ("--interval", "--files-per-batch")

Command = Callable[[SparkSession, Namespace], None]
_commands: dict[Command, Sequence[str]] = {}


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name, with the given `ARGUMENTS` entries."""

    def register(command: Command) -> Command:
        _commands[command] = arg_names
        return command

    return register


def _corpus(
    spark: SparkSession, options: Namespace
) -> AbstractContextManager[DataFrame]:
    quarantine_path = (
        f"{options.output}/malformed" if options.set_aside_malformed else None
    )
    if getattr(options, "line_numbers", False):
        return nullcontext(
            read_corpus(spark, options.corpus, options.input_format, quarantine_path)
        )
    return open_corpus(spark, options.corpus, options.input_format, quarantine_path)


def _load_text_model(spark: SparkSession, options: Namespace) -> Model:
    counters = read_counters(spark, options.counters)
    return saved_runs.load_text_model(
        options.counts, counters, options.output, options.classes
    )


def _classify(spark: SparkSession, options: Namespace, model: Model) -> None:
    with _corpus(spark, options) as corpus:
        predictions_path = f"{options.output}/predictions"
        stages.save_predictions(
            corpus, model, predictions_path, options.output_format, options.num_files
        )


@_register_command("train", "test", "output", "num_files", "--classes", *INPUT_ARGS)
def run(spark: SparkSession, options: Namespace) -> None:
    """Train, classify and evaluate, or resume doing so."""
    train_and_evaluate(
        spark,
        options.train,
        options.test,
        options.output,
        options.num_files,
        classes=options.classes,
        input_format=options.input_format,
        set_aside_malformed=options.set_aside_malformed,
    )


@_register_command("train", "test", "output", "num_files", "--classes")
def run_stages(spark: SparkSession, options: Namespace) -> None:
    """Train, classify and evaluate through text files of counts, token scores, scores and predictions."""
    run_text_pipeline(
        spark,
        options.train,
        options.test,
        options.output,
        options.num_files,
        options.classes,
    )


@_register_command("corpus", "output", "--classes", *INPUT_ARGS)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train a model and save it."""
    with _corpus(spark, options) as corpus:
        print(stages.train_and_save(corpus, options.output, options.classes).statistics)


@_register_command("corpus", "output", "--classes", "--num-files", *INPUT_ARGS)
def count(spark: SparkSession, options: Namespace) -> None:
    """Train a model and save it as text: count lines in 'counts', and totals in 'counters'."""
    with _corpus(spark, options) as corpus:
        stages.save_term_counts(
            corpus,
            options.output,
            options.classes,
            options.num_files,
            counters_format="text",
        )


@_register_command(
    "model",
    "corpus",
    "output",
    "--num-files",
    "--output-format",
    "--line-numbers",
    *INPUT_ARGS,
)
def classify(spark: SparkSession, options: Namespace) -> None:
    """Classify a corpus with a saved model."""
    _classify(spark, options, load_model(spark, options.model))


@_register_command(
    *TEXT_MODEL_ARGS,
    "corpus",
    "output",
    "--num-files",
    "--output-format",
    "--line-numbers",
    *INPUT_ARGS,
)
def classify_by_counts(spark: SparkSession, options: Namespace) -> None:
    """Classify a corpus with a model that was saved as text."""
    _classify(spark, options, _load_text_model(spark, options))


@_register_command(
    *TEXT_MODEL_ARGS, "corpus", "output", "--num-files", "--line-numbers", *INPUT_ARGS
)
def score_tokens(spark: SparkSession, options: Namespace) -> None:
    """Write a score line for every token occurrence and class to 'token_scores'."""
    model = _load_text_model(spark, options)
    with _corpus(spark, options) as corpus:
        stages.save_token_score_lines(
            corpus, model, f"{options.output}/token_scores", options.num_files
        )


@_register_command("saved", "output", "--classes")
def evaluate(spark: SparkSession, options: Namespace) -> None:
    """Report the accuracy of saved prediction lines."""
    saved_runs.evaluate_predictions(
        spark, options.saved, options.output, options.classes
    )


@_register_command("corpus", "output", "--set-aside-malformed")
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load corpus files into a table."""
    ingest_corpus(
        spark, options.corpus, options.output, strict=not options.set_aside_malformed
    )


@_register_command("saved", "output", "--classes")
def load_counts(spark: SparkSession, options: Namespace) -> None:
    """Load saved count lines into a table."""
    saved_runs.load_counts(spark, options.saved, options.output, options.classes)


@_register_command("saved", "output", "--classes")
def load_scores(spark: SparkSession, options: Namespace) -> None:
    """Load saved score lines into a table."""
    saved_runs.load_scores(spark, options.saved, options.output, options.classes)


@_register_command("saved", "counters", "output", "--classes", "--num-files")
def sum_token_scores(spark: SparkSession, options: Namespace) -> None:
    """Add saved token scores up to document scores."""
    counters = read_counters(spark, options.counters)
    saved_runs.aggregate_token_scores(
        options.saved, counters, options.output, options.classes, options.num_files
    )


@_register_command("saved", "output", "--classes", "--num-files")
def pick_best(spark: SparkSession, options: Namespace) -> None:
    """Reduce saved document scores to predictions."""
    saved_runs.predict_from_saved_scores(
        spark, options.saved, options.output, options.classes, options.num_files
    )


@_register_command("store", "batch", "corpus", "--classes", "--input-format")
def update(spark: SparkSession, options: Namespace) -> None:
    """Add a corpus to a stored model, once."""
    corpus = read_corpus(spark, options.corpus, options.input_format, with_ids=False)
    applied = add_documents(
        ModelStore(spark, options.store, options.classes), options.batch, corpus
    )
    print(f"{options.batch}: {'applied' if applied else 'applied before, skipped'}")


@_register_command("corpus", "store", "--classes", *STREAMING_ARGS)
def stream_train(spark: SparkSession, options: Namespace) -> None:
    """Add the corpus files that arrive in a folder to a stored model."""
    job = ContinuousTraining(ModelStore(spark, options.store, options.classes))
    job.start(
        read_line_stream(spark, options.corpus, options.files_per_batch),
        options.interval,
    ).awaitTermination()


@_register_command("feed_job", "model", "feed", "output", *STREAMING_ARGS)
def stream_feed(spark: SparkSession, options: Namespace) -> None:
    """Classify or monitor the stories that arrive in a folder."""
    job = FEED_JOBS[options.feed_job](load_model(spark, options.model), options.output)
    job.start(
        read_feed(spark, options.feed, options.files_per_batch), options.interval
    ).awaitTermination()


@_register_command("model", "feed", "changes", "output", *STREAMING_ARGS)
def stream_label_check(spark: SparkSession, options: Namespace) -> None:
    """Check the predictions for arriving stories against the label changes that follow."""
    feed = read_feed(spark, options.feed, options.files_per_batch)
    changes = read_label_changes(spark, options.changes, options.files_per_batch)
    job = DelayedLabelCheck(load_model(spark, options.model), options.output)
    job.start(feed, changes, options.interval).awaitTermination()


@_register_command("job", "tables", "output", "--num-files")
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made job on a folder of tables, and write its rows to the table 'result'."""
    job = discover_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    if options.num_files is not None and "num_files" not in job_params:
        raise ValueError(f"{options.job} has no number of files to choose")
    job_kwargs = {
        name: getattr(options, name)
        for name in ("output", "num_files")
        if name in job_params
    }
    job(spark, options.tables, **job_kwargs).write.parquet(f"{options.output}/result")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wordodds", description="Text classification by word counts, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    jobs_help = "jobs:\n" + "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in discover_jobs().items()
    )
    for command, arg_names in _commands.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=jobs_help if command is query else None,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with an error message and a non-zero status on invalid input or arguments."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(SparkSession.builder.getOrCreate(), options)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"wordodds: {error}") from error
