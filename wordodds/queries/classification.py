"""Jobs that score and classify a corpus with a freshly trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wordodds.classes import NEWS_CLASSES
from wordodds.operators import scoring, validation
from wordodds.operators.documents import tokenize
from wordodds.operators.model import train
from wordodds.plans import stages
from wordodds.queries import sql
from wordodds.queries.inputs import Inputs, Workspace, output_folder

LANGUAGES = ("de", "en", "es", "fr")
# Classification tasks on the documents table, mapped to their target classes.
LABEL_TASKS = {
    "lang": LANGUAGES,
    "multi": ("de", "fr", "lowq", "toxic"),
    "quality": ("bad", "good"),
    "toxic": ("clean", "toxic"),
}


def classify_corpus(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Write each test document's predicted class as a text line, then read back and return the output."""
    with Workspace(spark, sf_dir, output) as workspace:
        path = f"{workspace.output}/predictions"
        return stages.save_predictions(
            workspace.corpus("test_lines"), workspace.model(), path, num_files=num_files
        )


PREDICTIONS_SQL = (
    f"WITH {sql.CLASSIFIED} SELECT doc_id, labels, prediction, score FROM predictions"
)


def document_class_scores(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    num_files: int | None = None,
    file_format: str = "text",
) -> DataFrame:
    """Write each test document's per-class scores, then read back and return the output."""
    inputs = Inputs(spark, sf_dir)
    path = f"{output_folder(spark, output)}/scores"
    return stages.save_class_scores(
        inputs.corpus("test_lines"), inputs.model(), path, file_format, num_files
    )


CLASS_SCORES_SQL = (
    f"WITH {sql.CLASSIFIED} SELECT doc_id, labels, class, score FROM scores"
)


def token_log_likelihoods(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Write each test token's smoothed log-likelihood per class, along with the underlying counts."""
    inputs = Inputs(spark, sf_dir)
    path = f"{output_folder(spark, output)}/token_scores"
    return stages.save_token_scores(
        inputs.corpus("test_lines"), inputs.model(), path, num_files
    )


TOKEN_LOG_LIKELIHOODS_SQL = f"""
WITH {sql.TRAINED}, {sql.TEST}, {sql.FREQUENCIES}
SELECT doc_id, token, class, tf, coalesce(n, 0) AS n, class_tokens, vocab_size, {sql.LOGLIK} AS loglik
FROM (SELECT * FROM frequencies, model) LEFT JOIN model_counts USING (class, token)"""


def class_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each test document's ranked class probabilities, normalized to sum to 1."""
    return scoring.class_probabilities(Inputs(spark, sf_dir).scored(), NEWS_CLASSES)


CLASS_PROBABILITIES_SQL = f"""
WITH {sql.CLASSIFIED},
odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY doc_id)) AS odds FROM scores),
shares AS (SELECT *, odds / sum(odds) OVER (PARTITION BY doc_id) AS share FROM odds)
SELECT doc_id, class, if(share < 1e-12, 0, share) AS probability, place::INT AS place FROM shares"""


def classify_table_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the ``documents`` table and predict on the 20% holdout."""
    inputs = Inputs(spark, sf_dir)
    corpus = inputs.table("documents").selectExpr(
        "doc_id", "nvl(lang, '') AS labels", "text AS body"
    )
    train_df, holdout_df = validation.holdout_split(
        tokenize(inputs.spread(corpus, "documents"))
    )
    return scoring.classify(holdout_df, train(train_df, LANGUAGES))


LANGUAGE_PREDICTIONS_SQL = f"""
WITH classes(class) AS (VALUES ('de'), ('en'), ('es'), ('fr')),
corpus AS (SELECT doc_id, coalesce(lang, '') AS labels, {sql.tokens("text")} AS tokens FROM documents),
train AS (FROM corpus WHERE doc_id % 5 <> 0), test AS (FROM corpus WHERE doc_id % 5 = 0),
{sql.model()}, {sql.scores()}, {sql.PREDICTIONS}
SELECT doc_id, labels, prediction, score FROM predictions"""


def evaluate_label_tasks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare holdout accuracy with a majority-class baseline for four tasks on the ``documents`` table."""
    inputs = Inputs(spark, sf_dir)
    ratings = inputs.table("labels").withColumn("is_rated", lit(True))
    corpus = (
        inputs.spread(inputs.table("documents"), "documents")
        .join(ratings, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "nvl(lang, '') AS lang",
            "concat(nvl(lang, ''), if(quality = 0, ',lowq', ''), if(toxic = 1, ',toxic', '')) AS multi",
            "if(is_rated, if(quality = 1, 'good', 'bad'), NULL) AS quality",
            "if(is_rated, if(toxic = 1, 'toxic', 'clean'), NULL) AS toxic",
            "text AS body",
        )
    )
    return validation.evaluate_tasks(
        *validation.holdout_split(tokenize(corpus)), LABEL_TASKS
    )


LABEL_TASK_ACCURACY_SQL = f"""
WITH rated AS (
    SELECT doc_id, coalesce(lang, '') AS lang, quality, toxic, is_rated, {sql.tokens("text")} AS tokens
    FROM documents LEFT JOIN (SELECT *, true AS is_rated FROM labels) USING (doc_id)),
corpus(member, doc_id, labels, tokens) AS (
    SELECT 'lang', doc_id, lang, tokens FROM rated
    UNION ALL SELECT 'multi', doc_id, lang || if(quality = 0, ',lowq', '') || if(toxic = 1, ',toxic', ''), tokens
        FROM rated
    UNION ALL SELECT 'quality', doc_id, if(quality = 1, 'good', 'bad'), tokens FROM rated WHERE is_rated
    UNION ALL SELECT 'toxic', doc_id, if(toxic = 1, 'toxic', 'clean'), tokens FROM rated WHERE is_rated),
tasks(member, names) AS (VALUES
    ('lang', ['de', 'en', 'es', 'fr']), ('multi', ['de', 'fr', 'lowq', 'toxic']),
    ('quality', ['bad', 'good']), ('toxic', ['clean', 'toxic'])),
{sql.model(training="FROM corpus WHERE doc_id % 5 <> 0", classes="SELECT member, unnest(names) AS class FROM tasks")},
{sql.scores(documents="FROM corpus WHERE doc_id % 5 = 0")}, {sql.PREDICTIONS},
majority AS (SELECT member, first(class ORDER BY class_docs DESC, class) AS largest FROM model GROUP BY member)
SELECT task, total, correct, majority_correct, accuracy FROM (
    SELECT member AS task, {sql.ACCURACY}, count(*) FILTER (contains(labels, largest)) AS majority_correct
    FROM majority LEFT JOIN predictions USING (member) GROUP BY member)"""
