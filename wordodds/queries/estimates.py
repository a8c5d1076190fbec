"""Approximate jobs that accept a small, documented error in exchange for bounded memory or less computation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordodds.classes import NEWS_CLASSES
from wordodds.operators import sketches
from wordodds.queries.inputs import Inputs


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the overall and per-class vocabulary sizes, for sizing a model before training."""
    return sketches.estimate_vocabulary(Inputs(spark, sf_dir).training(), NEWS_CLASSES)


def approx_frequent_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens that make up a thousandth or more of each class, found without counting the whole vocabulary."""
    return sketches.frequent_tokens(Inputs(spark, sf_dir).training(), NEWS_CLASSES)


def approx_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each test token's per-class training count using a fixed-size sketch."""
    inputs = Inputs(spark, sf_dir)
    return sketches.estimate_term_counts(inputs.training(), inputs.test(), NEWS_CLASSES)


def approx_margin_quantiles(
    spark: SparkSession,
    sf_dir: str,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate prediction margin percentiles per predicted class, for setting a manual review threshold."""
    return sketches.margin_quantiles(Inputs(spark, sf_dir).predictions(), percents)


def sampled_accuracy(
    spark: SparkSession, sf_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate accuracy from a random sample of the test corpus. Only the sample is tokenized and scored."""
    inputs = Inputs(spark, sf_dir)
    sample_df = sketches.sampled_accuracy(
        inputs.corpus("test_lines"), inputs.model(), fraction, seed
    )
    return sample_df.select("doc_id", "prediction", "is_correct", "accuracy_estimate")
