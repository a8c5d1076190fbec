"""Jobs that validate and preprocess a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from wordodds.classes import NEWS_CLASSES
from wordodds.operators import documents
from wordodds.queries import sql
from wordodds.queries.inputs import Inputs
from wordodds.sources.layouts import corpus_fields, parse_corpus_lines
from wordodds.sources.tables import read_table


def validate_corpus_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each training and test file, counting lines that are malformed, have no tokens or match no class."""
    train_df, test_df = (
        read_table(spark, sf_dir, f"{corpus}_lines").withColumn("corpus", lit(corpus))
        for corpus in ("train", "test")
    )
    lines = train_df.union(test_df).withColumns(corpus_fields())
    return documents.profile_lines(lines, NEWS_CLASSES, by=["corpus", "file_name"])


LINE_PROFILE_SQL = f"""
WITH {sql.CLASSES}, {sql.TRAIN}, {sql.TEST},
lines AS (
    SELECT 'train' AS corpus, * FROM train_lines LEFT JOIN train USING (doc_id, file_name)
    UNION ALL SELECT 'test', * FROM test_lines LEFT JOIN test USING (doc_id, file_name))
SELECT corpus, file_name, count(*) AS n_lines,
    count(*) FILTER (labels IS NULL) AS malformed,
    count(*) FILTER (labels = '') AS unlabelled,
    count(*) FILTER (labels <> '' AND n_classes = 0) AS classless,
    count(*) FILTER (n_classes > 1) AS multi_class,
    count(*) FILTER (len(tokens) = 0) AS tokenless,
    coalesce(max(len(tokens)), 0) AS max_tokens
FROM (SELECT *, (SELECT count(*) FROM classes WHERE contains(labels, class)) AS n_classes FROM lines)
GROUP BY corpus, file_name"""


def tokenize_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training document's tokens, in order, and its token count."""
    return (
        Inputs(spark, sf_dir)
        .training()
        .withColumn("n_tokens", size("tokens").cast("bigint"))
    )


TOKENS_SQL = f"WITH {sql.TRAIN} SELECT doc_id, labels, tokens, len(tokens) AS n_tokens FROM train"


def term_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute term frequencies for each test document."""
    return documents.term_frequencies(Inputs(spark, sf_dir).test().drop("labels"))


TERM_FREQUENCIES_SQL = f"WITH {sql.TEST}, {sql.FREQUENCIES} FROM frequencies"


def assign_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each training document to the classes that match its labels."""
    return documents.assign_classes(
        parse_corpus_lines(read_table(spark, sf_dir, "train_lines")).valid, NEWS_CLASSES
    )


CLASS_ASSIGNMENTS_SQL = f"""
WITH {sql.CLASSES}, {sql.TRAIN}
SELECT doc_id, class, (count(*) OVER (PARTITION BY doc_id))::INT AS n_classes
FROM train JOIN classes ON contains(labels, class)"""
