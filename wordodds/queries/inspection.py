"""Jobs that inspect feature importance, low-confidence predictions and vocabulary coverage."""

from pyspark.sql import DataFrame, SparkSession

from wordodds.classes import NEWS_CLASSES
from wordodds.operators import inspection
from wordodds.operators.documents import tokenize
from wordodds.queries import sql
from wordodds.queries.inputs import Inputs


def top_class_tokens(spark: SparkSession, sf_dir: str, k: int = 50) -> DataFrame:
    """Return the top ``k`` tokens per class by log-likelihood ratio."""
    return inspection.top_class_tokens(Inputs(spark, sf_dir).model(allow_empty=True), k)


TOP_CLASS_TOKENS_SQL = f"""
WITH {sql.TRAINED},
likelihoods AS (
    SELECT class, token, n, {sql.LOGLIK} AS loglik
    FROM (SELECT * FROM model, (SELECT DISTINCT token FROM model_tokens)) LEFT JOIN model_counts USING (class, token)),
leads AS (
    SELECT own.class, own.token, own.n, own.loglik - max(other.loglik) AS log_ratio
    FROM likelihoods own JOIN likelihoods other ON own.token = other.token AND own.class <> other.class
    WHERE own.n > 0 GROUP BY own.class, own.token, own.n, own.loglik)
SELECT *, (row_number() OVER (PARTITION BY class ORDER BY round(log_ratio, 6) DESC, token))::INT AS place
FROM leads QUALIFY place <= 50"""


def select_tokens_chi_square(
    spark: SparkSession, sf_dir: str, k: int = 500
) -> DataFrame:
    """Select the top ``k`` tokens per class by chi-square statistic, as the vocabulary for a compact model."""
    return inspection.chi_square_tokens(
        Inputs(spark, sf_dir).training(), NEWS_CLASSES, k
    )


CHI_SQUARE_TOKENS_SQL = f"""
WITH {sql.CLASSES}, {sql.TRAIN},
{sql.model(training="SELECT 0 AS member, labels, list_distinct(tokens) AS tokens FROM train")},
cells AS (
    SELECT class, token, n::HUGEINT AS a, holders - n AS b, class_docs - n AS c, n_docs - class_docs - holders + n AS d
    FROM model_counts JOIN model USING (class)
    JOIN (SELECT token, count(*) AS holders FROM model_tokens GROUP BY token) USING (token)),
associated AS (
    SELECT class, token, a::BIGINT AS docs_in_class, b AS docs_outside,
        (a + b + c + d) * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
    FROM cells WHERE a * d > b * c)
SELECT *, (row_number() OVER (PARTITION BY class ORDER BY round(chi_square, 6) DESC, token))::INT AS place
FROM associated QUALIFY place <= 500"""


def explain_predictions(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` tokens that contribute most to each test prediction's margin over the runner-up class."""
    inputs = Inputs(spark, sf_dir)
    return inspection.explain_predictions(
        inputs.corpus("test_lines"), inputs.model(), k
    )


_PREDICTION_MARGINS = """calls AS (
    SELECT doc_id, prediction, next.class AS runner_up, round(predictions.score - next.score, 4) AS margin
    FROM predictions JOIN (FROM scores WHERE place = 2) next USING (doc_id))"""
EXPLANATIONS_SQL = f"""
WITH {sql.CLASSIFIED}, {_PREDICTION_MARGINS}, {sql.FREQUENCIES},
contributions AS (
    SELECT doc_id, prediction, runner_up, token, tf * sum(if(class = prediction, 1, -1) * {sql.LOGLIK}) AS contribution
    FROM (SELECT *, unnest([prediction, runner_up]) AS class FROM frequencies JOIN calls USING (doc_id))
    JOIN model USING (class) LEFT JOIN model_counts USING (class, token)
    GROUP BY doc_id, prediction, runner_up, token, tf)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY round(contribution, 6) DESC, token))::INT AS place,
    prediction, runner_up, token, contribution
FROM contributions QUALIFY place <= 3"""


def least_confident_predictions(
    spark: SparkSession, sf_dir: str, k: int = 100
) -> DataFrame:
    """Return the ``k`` lowest-margin predictions per predicted class for manual review."""
    return inspection.lowest_margin_predictions(
        Inputs(spark, sf_dir).scored(), NEWS_CLASSES, k
    )


LEAST_CONFIDENT_PREDICTIONS_SQL = f"""
WITH {sql.CLASSIFIED}, {_PREDICTION_MARGINS}
SELECT prediction, (row_number() OVER (PARTITION BY prediction ORDER BY margin, doc_id))::INT AS place,
    doc_id, runner_up, margin
FROM calls QUALIFY place <= 100"""


def unseen_token_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the out-of-vocabulary token rate for each test file."""
    inputs = Inputs(spark, sf_dir)
    documents = tokenize(inputs.corpus("test_lines", "file_name"))
    return inspection.unseen_token_rates(
        documents, inputs.model(allow_empty=True), by="file_name"
    )


UNSEEN_TOKEN_RATES_SQL = f"""
WITH {sql.TRAIN}, {sql.TEST},
unseen AS (
    FROM (SELECT doc_id, file_name, unnest(tokens) AS token FROM test)
    ANTI JOIN (SELECT unnest(tokens) AS token FROM train) USING (token)),
counted AS (SELECT *, (SELECT count(*) FROM unseen WHERE unseen.doc_id = test.doc_id) AS n_unseen FROM test)
SELECT file_name, count(*) AS n_docs, sum(len(tokens))::BIGINT AS n_tokens, sum(n_unseen)::BIGINT AS unseen_tokens,
    (SELECT count(DISTINCT token) FROM unseen WHERE unseen.file_name = counted.file_name) AS distinct_unseen,
    count(*) FILTER (n_unseen > 0 AND n_unseen = len(tokens)) AS all_unseen_docs,
    sum(n_unseen) / nullif(sum(len(tokens)), 0) AS unseen_rate
FROM counted GROUP BY file_name"""
