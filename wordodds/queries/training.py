"""Jobs that train the model on the training corpus and publish it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordodds.classes import NEWS_CLASSES
from wordodds.operators import counting, model
from wordodds.plans import stages
from wordodds.queries import sql
from wordodds.queries.inputs import Inputs, Workspace, output_folder


def train_model(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    classes: Sequence[str] = NEWS_CLASSES,
) -> DataFrame:
    """Train and save the model, then return the counts and statistics read back from storage."""
    with Workspace(spark, sf_dir, output) as workspace:
        saved_model = stages.train_and_save(
            workspace.corpus("train_lines"), f"{workspace.output}/model", classes
        )
    return model.model_to_dataframe(saved_model)


MODEL_SQL = f"""
WITH {sql.TRAINED}
SELECT class, coalesce(token, '') AS token, coalesce(n, 0) AS n, class_docs, class_tokens, n_docs, vocab_size
FROM model LEFT JOIN model_counts USING (class)"""


def save_term_counts(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Write per-class term counts as text lines, along with the totals, and return the written lines."""
    with Workspace(spark, sf_dir, output) as workspace:
        return stages.save_term_counts(
            workspace.corpus("train_lines"), workspace.output, num_files=num_files
        )


COUNT_LINES_SQL = f"""
WITH {sql.TRAINED} SELECT class, token, n, class || ' ' || token || chr(9) || n AS line FROM model_counts"""


def vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus's documents, token occurrences and exact number of distinct tokens."""
    return counting.corpus_size(Inputs(spark, sf_dir).training())


CORPUS_SIZE_SQL = f"""
WITH {sql.TRAIN}
SELECT (SELECT count(*) FROM train) AS n_docs, count(*) AS n_tokens, count(DISTINCT token) AS vocab_size
FROM (SELECT unnest(tokens) AS token FROM train)"""


def class_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training document count, token count and smoothed log prior of each class."""
    return model.class_statistics(Inputs(spark, sf_dir).training(), NEWS_CLASSES)


CLASS_STATISTICS_SQL = f"""
WITH {sql.TRAINED} SELECT class, class_docs, class_tokens, n_docs, {sql.LOGPRIOR} AS logprior FROM model"""


def export_likelihood_table(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the priors and the log-likelihood of every (class, token) pair for scoring in external systems."""
    return stages.export_likelihoods(
        Inputs(spark, sf_dir).model(), output_folder(spark, output)
    )


LIKELIHOOD_TABLE_SQL = f"""
WITH {sql.TRAINED}, vocabulary AS (SELECT token FROM model_tokens UNION SELECT '')
SELECT class, token, coalesce(n, 0) AS n, {sql.LOGLIK} AS loglik
FROM (SELECT * FROM model, vocabulary) LEFT JOIN model_counts USING (class, token)"""
