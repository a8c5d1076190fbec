"""Model selection jobs that compare training sets, smoothing strengths and pruning thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordodds.classes import NEWS_CLASSES
from wordodds.operators import tuning, validation
from wordodds.operators.backtest import backtest_retraining
from wordodds.operators.evaluation import mark_correct
from wordodds.queries import sql
from wordodds.queries.inputs import Inputs

_MEMBER_ACCURACY = f"""
    SELECT member, n_docs AS train_docs, vocab_size, {sql.ACCURACY}
    FROM (SELECT DISTINCT member, n_docs, vocab_size FROM model) LEFT JOIN predictions USING (member)
    GROUP BY member, n_docs, vocab_size"""
_CLASSES_OF_MEMBERS = "SELECT * FROM members, classes"
_SCORED_BY_ALL_MEMBERS = sql.scores(documents="SELECT * FROM members, test")


def cross_validate(spark: SparkSession, sf_dir: str, folds: int = 5) -> DataFrame:
    """The accuracy on each fold of the training corpus of a model trained on the other folds."""
    return validation.cross_validate(
        Inputs(spark, sf_dir).training(), NEWS_CLASSES, folds
    )


FOLD_ACCURACY_SQL = f"""
WITH {sql.CLASSES}, {sql.TRAIN}, members AS (SELECT range::INT AS member FROM range(5)),
folded AS (SELECT *, (doc_id % 5 + 5) % 5 AS fold FROM train),
{sql.model(training="FROM members JOIN folded ON member <> fold", classes=_CLASSES_OF_MEMBERS)},
{sql.scores(documents="SELECT fold AS member, * FROM folded")}, {sql.PREDICTIONS}
SELECT member AS fold, * EXCLUDE (member) FROM ({_MEMBER_ACCURACY})"""


def leave_one_out_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a leave-one-out prediction for each training document, for evaluation without a test corpus."""
    predictions = validation.leave_one_out(
        Inputs(spark, sf_dir).corpus("train_lines"), NEWS_CLASSES
    )
    return mark_correct(predictions).drop("labels")


LEAVE_ONE_OUT_SQL = f"""
WITH {sql.TRAINED},
frequencies AS (
    SELECT doc_id, labels, n_tokens, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS holders
    FROM (SELECT doc_id, labels, len(tokens) AS n_tokens, unnest(tokens) AS token FROM train)
    GROUP BY doc_id, labels, n_tokens, token),
own AS (SELECT *, count(*) FILTER (holders = 1) OVER (PARTITION BY doc_id) AS own_tokens FROM frequencies),
left_out AS (
    SELECT member, doc_id, labels, n_tokens, class, tf, m, k, coalesce(n, 0) - within * tf AS n,
        class_docs - within AS class_docs, class_tokens - within * n_tokens AS class_tokens,
        n_docs - 1 AS n_docs, vocab_size - own_tokens AS vocab_size
    FROM (SELECT *, contains(labels, class)::INT AS within FROM own, model)
    LEFT JOIN model_counts USING (member, class, token)),
scores AS (
    SELECT *, {sql.CLASS_RANK} AS place FROM (
        SELECT member, doc_id, labels, n_tokens, class, any_value({sql.LOGPRIOR}) + sum(tf * {sql.LOGLIK}) AS score
        FROM left_out WHERE vocab_size > 0 GROUP BY member, doc_id, labels, n_tokens, class)),
{sql.PREDICTIONS}
SELECT doc_id, prediction, score, is_correct FROM predictions"""


def backtest_daily_retraining(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest daily retraining against a fixed model, using test-then-train evaluation on the labelled feed."""
    inputs = Inputs(spark, sf_dir)
    feed = inputs.labelled_stories().withColumn(
        "received_day", col("received_at").cast("date")
    )
    return backtest_retraining(inputs.corpus("train_lines"), feed, NEWS_CLASSES)


_TRAINING_BY_DAY = """
    SELECT member, labels, tokens FROM members, train
    UNION ALL SELECT member, labels, tokens FROM members JOIN feed ON day < member"""
DAILY_RETRAINING_SQL = f"""
WITH {sql.CLASSES}, {sql.TRAIN}, {sql.STORIES},
feed AS (SELECT *, received_at::DATE AS day FROM stories WHERE labels <> ''),
members AS (SELECT DISTINCT day AS member FROM feed),
{sql.model("fixed")}, {sql.scores("fixed_scores", "SELECT 0 AS member, * FROM feed", of="fixed")},
{sql.model(training=_TRAINING_BY_DAY, classes=_CLASSES_OF_MEMBERS)},
{sql.scores(documents="SELECT day AS member, * FROM feed")}, {sql.PREDICTIONS},
fixed_hits AS (
    SELECT day FROM fixed_scores JOIN feed USING (doc_id, labels) WHERE place = 1 AND contains(labels, class))
SELECT member AS received_day, train_docs, vocab_size, total,
    (SELECT count(*) FROM fixed_hits WHERE day = member) AS correct_fixed, correct AS correct_retrained
FROM ({_MEMBER_ACCURACY})"""


def smoothing_sweep(
    spark: SparkSession,
    sf_dir: str,
    strengths: Sequence[float] = (1, 10, 100, 1000, 10000, 100000),
) -> DataFrame:
    """Compute test accuracy for each smoothing strength and flag the best one."""
    inputs = Inputs(spark, sf_dir)
    return tuning.smoothing_sweep(inputs.model(), inputs.test(), strengths)


ACCURACY_BY_SMOOTHING_SQL = f"""
WITH {sql.CLASSES}, {sql.TRAIN}, {sql.TEST}, {sql.model("plain")},
members(member) AS (VALUES (1), (10), (100), (1000), (10000), (100000)),
model AS (SELECT members.member, members.member AS m, plain.* EXCLUDE (member, m) FROM members, plain),
model_counts AS (SELECT members.member, class, token, n FROM members, plain_counts),
{_SCORED_BY_ALL_MEMBERS}, {sql.PREDICTIONS}
SELECT member::BIGINT AS m, total, correct, accuracy, row_number() OVER (ORDER BY correct DESC, member) = 1 AS is_best
FROM ({_MEMBER_ACCURACY})"""


def learning_curve(
    spark: SparkSession, sf_dir: str, percents: Sequence[int] = (5, 10, 25, 50, 100)
) -> DataFrame:
    """The test accuracy on growing shares of the training corpus, to tell whether more labelled text would help."""
    inputs = Inputs(spark, sf_dir)
    return tuning.learning_curve(
        inputs.training(), inputs.test(), NEWS_CLASSES, percents
    )


LEARNING_CURVE_SQL = f"""
WITH {sql.CLASSES}, {sql.TRAIN}, {sql.TEST}, members(member) AS (VALUES (5), (10), (25), (50), (100)),
{sql.model(training="FROM members JOIN train ON (doc_id % 100 + 100) % 100 < member", classes=_CLASSES_OF_MEMBERS)},
{_SCORED_BY_ALL_MEMBERS}, {sql.PREDICTIONS}
SELECT member AS train_percent, * EXCLUDE (member) FROM ({_MEMBER_ACCURACY})"""


def vocabulary_pruning_sweep(
    spark: SparkSession, sf_dir: str, min_counts: Sequence[int] = (1, 2, 5, 20, 100)
) -> DataFrame:
    """Compute model size and test accuracy after pruning rare tokens at each minimum count threshold."""
    inputs = Inputs(spark, sf_dir)
    return tuning.pruning_sweep(
        inputs.model(allow_empty=True), inputs.test(), min_counts
    )


_PRUNED_TRAINING = """
    SELECT member, doc_id, labels, list(token) FILTER (token IS NOT NULL) AS tokens
    FROM (SELECT member, doc_id, labels FROM members, train)
    LEFT JOIN (FROM words JOIN kept USING (token)) USING (member, doc_id) GROUP BY member, doc_id, labels"""
ACCURACY_BY_PRUNING_SQL = f"""
WITH {sql.CLASSES}, {sql.TRAIN}, {sql.TEST}, members(member) AS (VALUES (1), (2), (5), (20), (100)),
words AS (SELECT doc_id, unnest(tokens) AS token FROM train),
kept AS (SELECT member, token, true AS is_kept FROM members, words GROUP BY member, token HAVING count(*) >= member),
{sql.model(training=_PRUNED_TRAINING, classes=_CLASSES_OF_MEMBERS)},
scores AS (
    SELECT *, {sql.CLASS_RANK} AS place FROM (
        SELECT member, doc_id, labels, class, count(*) AS n_tokens,
            any_value({sql.LOGPRIOR}) + sum(if(is_kept, {sql.LOGLIK}, 0)) AS score
        FROM (SELECT * FROM (SELECT doc_id, labels, unnest(tokens) AS token FROM test), model)
        LEFT JOIN kept USING (member, token) LEFT JOIN model_counts USING (member, class, token)
        GROUP BY member, doc_id, labels, class)),
{sql.PREDICTIONS}
SELECT member AS min_count, vocab_size, (SELECT count(*) FROM model_counts c WHERE c.member = a.member) AS model_rows,
    total, correct, accuracy
FROM ({_MEMBER_ACCURACY}) a"""
