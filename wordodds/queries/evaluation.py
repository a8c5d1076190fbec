"""Jobs that evaluate the model on the test corpus."""

from pyspark.sql import DataFrame, SparkSession

from wordodds.classes import NEWS_CLASSES
from wordodds.operators import calibration, evaluation, shares
from wordodds.operators.documents import tokenize
from wordodds.operators.feed import deduplicate_stories
from wordodds.operators.scoring import classify
from wordodds.queries import sql
from wordodds.queries.inputs import Inputs


def mark_correct_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each prediction is correct and add the rank of the highest-scoring gold class."""
    predictions = evaluation.mark_correct(Inputs(spark, sf_dir).predictions())
    return evaluation.with_gold_rank(predictions, NEWS_CLASSES).select(
        "doc_id", "prediction", "is_correct", "gold_rank"
    )


GOLD_RANKS_SQL = f"""
WITH {sql.CLASSIFIED},
ranks AS (SELECT doc_id, (min(place) FILTER (contains(labels, class)))::INT AS gold_rank FROM scores GROUP BY doc_id)
SELECT doc_id, prediction, is_correct, gold_rank FROM predictions JOIN ranks USING (doc_id)"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents by gold class and predicted class, to show which classes get confused."""
    return evaluation.confusion_matrix(
        Inputs(spark, sf_dir).predictions(), NEWS_CLASSES
    )


CONFUSION_MATRIX_SQL = f"""
WITH {sql.CLASSIFIED},
cells AS (SELECT gold_class, class AS prediction FROM (FROM classes UNION SELECT 'NONE') gold(gold_class), classes),
pairs AS (
    SELECT doc_id, coalesce(class, 'NONE') AS gold_class, prediction
    FROM predictions LEFT JOIN classes ON contains(labels, class)),
counted AS (
    SELECT gold_class, prediction, count(doc_id) AS n_docs
    FROM cells LEFT JOIN pairs USING (gold_class, prediction) GROUP BY ALL)
SELECT *, n_docs / nullif(sum(n_docs) OVER (PARTITION BY gold_class), 0) AS share FROM counted"""


def class_precision_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class, with their micro and macro averages."""
    return evaluation.precision_recall(
        Inputs(spark, sf_dir).predictions(), NEWS_CLASSES
    )


PRECISION_RECALL_SQL = f"""
WITH {sql.CLASSIFIED},
counted AS (
    SELECT coalesce(class, 'micro') AS name,
        count(*) FILTER (contains(labels, class)) AS support,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (prediction = class AND is_correct) AS hits
    FROM classes LEFT JOIN predictions ON true GROUP BY ROLLUP (class)),
ratios AS (
    SELECT name AS class, support, predicted, hits,
        coalesce(hits / nullif(predicted, 0), 0) AS "precision",
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * hits / nullif(predicted + support, 0), 0) AS f1
    FROM counted)
FROM ratios
UNION ALL
SELECT 'macro', sum(support)::BIGINT, sum(predicted)::BIGINT, sum(hits)::BIGINT, avg("precision"), avg(recall), avg(f1)
FROM ratios WHERE class <> 'micro'"""


def accuracy_by_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy per power-of-two length bucket, to find the minimum useful document length."""
    return evaluation.accuracy_by_length(Inputs(spark, sf_dir).predictions())


ACCURACY_BY_LENGTH_SQL = f"""
WITH {sql.CLASSIFIED}
SELECT (2 ** floor(log2(n_tokens)))::BIGINT AS min_tokens, {sql.ACCURACY} FROM predictions GROUP BY 1"""


def class_ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact one-vs-rest ROC AUC and average precision per class, ranking documents by margin."""
    return evaluation.ranking_quality(Inputs(spark, sf_dir).scored(), NEWS_CLASSES)


_MARGINS = """
margins AS (
    SELECT own.class, contains(own.labels, own.class) AS is_positive, round(own.score - max(other.score), 4) AS margin
    FROM scores own JOIN scores other ON own.doc_id = other.doc_id AND own.class <> other.class
    GROUP BY own.doc_id, own.class, own.labels, own.score),
ranked AS (
    SELECT *, count(*) OVER at_least AS accepted, count(*) FILTER (is_positive) OVER at_least AS hits,
        count(*) FILTER (is_positive) OVER (PARTITION BY class, margin) AS tied_hits,
        count(*) FILTER (is_positive) OVER (PARTITION BY class) AS support
    FROM margins WINDOW at_least AS (PARTITION BY class ORDER BY margin DESC))"""
RANKING_QUALITY_SQL = f"""
WITH {sql.CLASSIFIED}, {_MARGINS}
SELECT class, count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives,
    avg((hits - tied_hits / 2) / nullif(support, 0)) FILTER (NOT is_positive) AS auc,
    avg(hits / accepted) FILTER (is_positive) AS average_precision
FROM classes LEFT JOIN ranked USING (class) GROUP BY class"""


def tune_class_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the margin threshold that maximizes F1 for each class."""
    return evaluation.best_thresholds(Inputs(spark, sf_dir).scored(), NEWS_CLASSES)


BEST_THRESHOLDS_SQL = f"""
WITH {sql.CLASSIFIED}, {_MARGINS}
SELECT class, margin AS threshold, accepted, hits, support, 2 * hits / (accepted + support) AS f1
FROM ranked WHERE support > 0 QUALIFY row_number() OVER (PARTITION BY class ORDER BY f1 DESC, margin DESC) = 1"""


def calibration_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare mean confidence with observed accuracy across ten confidence bins."""
    return calibration.calibration_bins(Inputs(spark, sf_dir).predictions())


CALIBRATION_BINS_SQL = f"""
WITH {sql.CLASSIFIED},
confident AS (
    SELECT is_correct, round(1 / sum(exp(scores.score - predictions.score)), 6) AS confidence
    FROM predictions JOIN scores USING (doc_id) GROUP BY doc_id, is_correct)
SELECT least(floor(10 * confidence), 9)::INT AS bin, {sql.ACCURACY}, avg(confidence) AS mean_confidence
FROM confident GROUP BY 1"""


def fit_score_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the temperature that overconfident scores should be divided by to give calibrated probabilities."""
    inputs = Inputs(spark, sf_dir)
    return calibration.fit_temperature(inputs.test(), inputs.model())


def bootstrap_f1_intervals(
    spark: SparkSession, sf_dir: str, resamples: int = 500
) -> DataFrame:
    """Compute per-class F1 on the test documents with a 95% bootstrap confidence interval."""
    return evaluation.bootstrap_f1(
        Inputs(spark, sf_dir).predictions(), NEWS_CLASSES, resamples
    )


def estimate_class_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the feed's daily class prevalence without its labels, adjusting predicted shares for test error rates."""
    inputs = Inputs(spark, sf_dir)
    model = inputs.model()
    feed = deduplicate_stories(
        inputs.table("feed_docs").selectExpr(
            "doc_id", "date(received_at) AS received_day", "body"
        )
    )
    error_rates = shares.error_rates(classify(inputs.test(), model), NEWS_CLASSES)
    return shares.adjusted_shares(
        classify(tokenize(feed), model), "received_day", error_rates, NEWS_CLASSES
    )


CLASS_SHARES_SQL = f"""
WITH {sql.CLASSIFIED}, {sql.STORIES}, {sql.scores("story_scores", "SELECT 0 AS member, * FROM stories")},
rates AS (
    SELECT class, avg((prediction = class)::INT) FILTER (contains(labels, class)) AS hit_rate,
        avg((prediction = class)::INT) FILTER (NOT contains(labels, class)) AS false_rate
    FROM classes LEFT JOIN (FROM predictions WHERE regexp_matches(labels, '[CEGM]CAT')) ON true GROUP BY class),
days AS (
    SELECT received_at::DATE AS received_day, classes.class, count(*) AS n_docs,
        count(*) FILTER (story_scores.class = classes.class) AS predicted
    FROM story_scores JOIN stories USING (doc_id), classes WHERE place = 1 GROUP BY ALL)
SELECT days.*, hit_rate, false_rate, CASE WHEN hit_rate > false_rate
    THEN greatest(0, least(1, (predicted / n_docs - false_rate) / (hit_rate - false_rate))) END AS estimated_share
FROM days JOIN rates USING (class)"""
