"""Pipeline stages as standalone jobs. Each writes to a new folder, and most return the saved output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from wordodds.classes import NEWS_CLASSES, normalize_classes
from wordodds.operators.documents import tokenize
from wordodds.operators.model import Model, count_by_class, likelihood_table, train
from wordodds.operators.saved_models import statistics_to_counters
from wordodds.operators.scoring import (
    class_scores,
    classify,
    lookup_counts,
    score,
    token_log_likelihoods,
)
from wordodds.sources.layouts import (
    format_class_score_lines,
    parse_count_lines,
    parse_score_lines,
    score_key,
)
from wordodds.sources.models import (
    load_model,
    save_counts_as_model,
    write_count_lines,
    write_counters,
)
from wordodds.sources.scores import write_scores
from wordodds.sources.text import read_lines, write_lines, write_parquet
from wordodds.storage.local import create_local_dataframe
from wordodds.storage.scratch import write_table


def train_and_save(
    corpus: DataFrame, path: str, classes: Sequence[str] = NEWS_CLASSES
) -> Model:
    """Train a model on a corpus, save it to ``path`` and return the reloaded model."""
    classes = normalize_classes(classes)
    save_counts_as_model(count_by_class(tokenize(corpus), classes), classes, path)
    return load_model(corpus.sparkSession, path)


def save_term_counts(
    corpus: DataFrame,
    output: str,
    classes: Sequence[str] = NEWS_CLASSES,
    num_files: int | None = None,
    counters_format: str = "parquet",
) -> DataFrame:
    """Write a corpus's count lines to ``counts`` and its totals to ``counters``, and print the totals.

    Together, the two folders form a complete model that `saved_runs.load_text_model` can load.
    """
    spark = corpus.sparkSession
    model = train(tokenize(corpus), classes, allow_empty=True)
    write_count_lines(model, f"{output}/counts", num_files)
    counters = statistics_to_counters(model.statistics)
    write_counters(spark, counters, f"{output}/counters", counters_format)
    print(" ".join(f"{name}={value}" for name, value in counters.items()))
    saved = read_lines(spark, f"{output}/counts").withColumn("text", col("line"))
    return parse_count_lines(saved, model.classes).valid.selectExpr(
        "class", "token", "n", "text AS line"
    )


def save_token_scores(
    corpus: DataFrame, model: Model, path: str, num_files: int | None = None
) -> DataFrame:
    """Write a table with one log-likelihood per document, distinct token and class."""
    token_scores = token_log_likelihoods(
        tokenize(corpus.select("doc_id", "body")), model
    )
    write_parquet(token_scores, path, num_files)
    return corpus.sparkSession.read.schema(token_scores.schema).parquet(path)


def save_token_score_lines(
    corpus: DataFrame, model: Model, path: str, num_files: int | None = None
) -> None:
    """Write one score line per token occurrence and class, as input for `saved_runs.aggregate_token_scores`.

    The output is dozens of times the size of the corpus, so the files are compressed and the lines are only generated
    in the write tasks, from one row per document and distinct token. Scores compress well only when repeated, so each
    lookup task sorts its partition to make rows with equal scores adjacent.
    """
    model.statistics.require_usable()
    token_counts = lookup_counts(
        tokenize(corpus.select("doc_id", "labels", "body")), model
    )
    # Sorting on a single numeric key is much faster than sorting on an array and a string.
    sort_key = shiftleft(xxhash64("counts"), 32).bitwiseOR(
        shiftrightunsigned(xxhash64("labels"), 32)
    )
    sorted_counts = token_counts.drop("token").sortWithinPartitions(sort_key)
    keyed_counts = sorted_counts.select(
        score_key().alias("key"), col("tf").cast("int"), "counts"
    )
    lines = format_class_score_lines(
        "key", model.classes, model.statistics.log_likelihoods()
    )
    write_lines(
        keyed_counts,
        explode(array_repeat(lines, "tf")),
        path,
        num_files,
        by=["key"],
        compressed=True,
    )


def _write_and_read(
    scores: DataFrame, model: Model, path: str, file_format: str, num_files: int | None
) -> DataFrame:
    spark = scores.sparkSession
    write_scores(scores, path, file_format, num_files)
    if file_format == "text":
        saved = parse_score_lines(read_lines(spark, path), model.classes).valid
    else:
        saved = spark.read.schema(scores.schema).parquet(path)
    return saved.select(
        col("doc_id").cast(scores.schema["doc_id"].dataType), "labels", "class", "score"
    )


def save_class_scores(
    corpus: DataFrame,
    model: Model,
    path: str,
    file_format: str = "text",
    num_files: int | None = None,
) -> DataFrame:
    """Write one score per document and class."""
    scored = score(tokenize(corpus.select("doc_id", "labels", "body")), model)
    return _write_and_read(
        class_scores(scored, model.classes), model, path, file_format, num_files
    )


def save_predictions(
    corpus: DataFrame,
    model: Model,
    path: str,
    file_format: str = "text",
    num_files: int | None = None,
) -> DataFrame:
    """Write the predicted class and its score for each document."""
    predictions = classify(tokenize(corpus.select("doc_id", "labels", "body")), model)
    saved = _write_and_read(
        predictions.withColumnRenamed("prediction", "class"),
        model,
        path,
        file_format,
        num_files,
    )
    return saved.withColumnRenamed("class", "prediction")


def export_likelihoods(model: Model, output: str) -> DataFrame:
    """Export a model as ``likelihoods`` and ``priors`` tables, so any system can score by summing log probabilities."""
    likelihoods = write_table(likelihood_table(model), f"{output}/likelihoods")
    rows = zip(model.classes, model.statistics.log_priors())
    priors = create_local_dataframe(
        likelihoods.sparkSession, rows, "class string, logprior double"
    )
    priors.coalesce(1).write.parquet(f"{output}/priors")
    return likelihoods
