"""Jobs that operate on models and predictions saved by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from wordodds.classes import NEWS_CLASSES
from wordodds.operators import saved_models, saved_scores
from wordodds.queries import sql
from wordodds.queries.inputs import Inputs, Workspace
from wordodds.sources.layouts import parse_count_lines, parse_score_lines
from wordodds.sources.models import save_model
from wordodds.sources.tables import read_table


def validate_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each saved model's count files against its counters, per class."""
    lines = parse_count_lines(read_table(spark, sf_dir, "count_lines"), NEWS_CLASSES)
    counters = read_table(spark, sf_dir, "model_counters")
    return saved_models.validate_models(
        lines.valid, lines.rejected, counters, NEWS_CLASSES
    )


MODEL_CHECKS_SQL = f"""
WITH {sql.CLASSES}, {sql.SAVED_COUNTS}, {sql.DECLARED_TOTALS},
cells AS (SELECT * FROM (SELECT model_name FROM count_lines UNION SELECT model_name FROM model_counters), classes),
counted AS (
    SELECT model_name, class, sum(n) AS n, count(*) FILTER (n_lines > 1) AS repeated
    FROM (SELECT model_name, class, token, sum(n) AS n, count(*) AS n_lines FROM saved_counts GROUP BY ALL)
    GROUP BY ALL),
checks AS (
    SELECT model_name, class, coalesce(n, 0)::BIGINT AS counted_tokens, coalesce(class_tokens, 0) AS declared_tokens,
        coalesce(repeated, 0) AS repeated_tokens,
        (SELECT count(*) FROM count_fields f WHERE f.model_name = cells.model_name AND NOT is_valid) AS rejected_lines,
        (SELECT count(DISTINCT token) FROM saved_counts s WHERE s.model_name = cells.model_name) AS distinct_tokens,
        coalesce(vocab_size, 0) AS declared_vocab
    FROM cells LEFT JOIN counted USING (model_name, class) LEFT JOIN declared USING (model_name, class))
SELECT *, counted_tokens = declared_tokens AND repeated_tokens = 0
    AND declared_vocab > 0 AND declared_vocab >= distinct_tokens AS is_consistent
FROM checks"""


def merge_saved_models(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all saved models into one and save it, without reading their corpora again."""
    with Workspace(spark, sf_dir, output) as workspace:
        merged = saved_models.merge_models(
            workspace.saved_counts(), workspace.table("model_counters"), NEWS_CLASSES
        )
    save_model(merged, f"{workspace.output}/model")
    return merged.with_statistics(merged.term_counts()).select(
        "class",
        "token",
        "n",
        "n_models",
        "class_tokens",
        "class_docs",
        "n_docs",
        "vocab_size",
    )


MERGED_MODEL_SQL = f"""
WITH {sql.CLASSES}, {sql.SAVED_COUNTS}, {sql.DECLARED_TOTALS},
merged AS (
    SELECT class, token, sum(n)::BIGINT AS n, count(DISTINCT model_name) AS n_models
    FROM saved_counts WHERE n > 0 GROUP BY ALL),
summed AS (SELECT class, sum(class_docs) AS class_docs, sum(n_docs) AS n_docs FROM declared GROUP BY class)
SELECT class, token, n, n_models, (sum(n) OVER (PARTITION BY class))::BIGINT AS class_tokens,
    coalesce(class_docs, 0)::BIGINT AS class_docs, coalesce(n_docs, 0)::BIGINT AS n_docs,
    (SELECT count(DISTINCT token) FROM merged) AS vocab_size
FROM merged LEFT JOIN summed USING (class)"""


def compare_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all usable saved models by their accuracy on the test corpus."""
    inputs = Inputs(spark, sf_dir)
    counters = inputs.table("model_counters")
    return saved_models.compare_models(
        inputs.saved_counts(), counters, inputs.test(), NEWS_CLASSES
    )


MODEL_RANKING_SQL = f"""
WITH {sql.CLASSIFIED_BY_SAVED_MODELS}
SELECT member AS model_name, correct, total, accuracy, (rank() OVER (ORDER BY correct DESC))::INT AS place
FROM (
    SELECT member, {sql.ACCURACY}
    FROM (SELECT DISTINCT member FROM model) LEFT JOIN predictions USING (member) GROUP BY member)"""


def saved_model_drift(
    spark: SparkSession, sf_dir: str, baseline: str = "main"
) -> DataFrame:
    """Compute the Jensen-Shannon divergence of each saved model's token distributions from the baseline's."""
    inputs = Inputs(spark, sf_dir)
    return saved_models.model_drift(
        inputs.saved_counts(), inputs.table("count_lines"), baseline, NEWS_CLASSES
    )


MODEL_DRIFT_SQL = f"""
WITH {sql.CLASSES}, {sql.SAVED_COUNTS},
shares AS (
    SELECT model_name, class, token, sum(n) / sum(sum(n)) OVER (PARTITION BY model_name, class) AS share
    FROM saved_counts WHERE n > 0 GROUP BY model_name, class, token),
cells AS (SELECT * FROM (SELECT DISTINCT model_name FROM count_lines WHERE model_name <> 'main'), classes),
paired AS (
    SELECT model_name, class, p, q, (coalesce(p, 0) + coalesce(q, 0)) / 2 AS mean
    FROM (SELECT cells.*, token, share AS p FROM cells JOIN shares USING (class) WHERE shares.model_name = 'main')
    FULL JOIN (SELECT model_name, class, token, share AS q FROM shares) USING (model_name, class, token))
SELECT model_name, class, count(p + q) AS shared_tokens,
    count(p) - count(p + q) AS only_main, count(q) - count(p + q) AS only_model,
    (sum(p * log2(p / mean)) + sum(q * log2(q / mean))) / 2 AS divergence
FROM cells LEFT JOIN paired USING (model_name, class) GROUP BY model_name, class"""


def compare_prediction_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the accuracy of each pair of saved runs on their shared documents using McNemar's test."""
    predictions = parse_score_lines(
        read_table(spark, sf_dir, "prediction_lines"), NEWS_CLASSES
    ).valid
    return saved_scores.compare_runs(predictions, NEWS_CLASSES)


RUN_COMPARISON_SQL = f"""
WITH {sql.saved_scores("prediction_lines")},
verdicts AS (
    SELECT *, contains(labels, class) AS is_correct FROM saved_scores
    QUALIFY row_number() OVER (PARTITION BY run_name, labels, doc_id ORDER BY score DESC, class) = 1),
compared AS (
    SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n_docs,
        count(*) FILTER (a.class = b.class) AS agree,
        count(*) FILTER (a.is_correct AND b.is_correct) AS both_correct,
        count(*) FILTER (a.is_correct AND NOT b.is_correct) AS only_a,
        count(*) FILTER (b.is_correct AND NOT a.is_correct) AS only_b
    FROM verdicts a JOIN verdicts b USING (labels, doc_id) WHERE a.run_name < b.run_name GROUP BY ALL)
SELECT *, (only_a - only_b) ** 2 / nullif(only_a + only_b, 0) AS mcnemar FROM compared"""
