"""Check that jobs return the same results when shuffle output is lost, as happens after an executor failure."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.comparison import assert_matches_sql, assert_rows
from wordodds.queries import classification, inspection
from wordodds.sources.text import repartition_for_output


def test_written_predictions_are_complete_after_shuffle_loss(
    spark, small_tables, losses
):
    predictions = classification.classify_corpus(spark, small_tables, num_files=20)
    assert_matches_sql(predictions, classification.PREDICTIONS_SQL, small_tables)
    assert losses


def test_totals_and_top_k_do_not_double_count_after_shuffle_loss(
    spark, small_tables, losses
):
    tokens = inspection.select_tokens_chi_square(spark, small_tables)
    assert_matches_sql(tokens, inspection.CHI_SQUARE_TOKENS_SQL, small_tables)
    assert losses


def test_output_partitioning_is_stable_under_floating_point_noise(spark):
    def get_partition_assignments(noise: float):
        scores = spark.range(200).select(
            col("id").alias("doc_id"), (col("id") + noise).alias("score")
        )
        return repartition_for_output(scores, 5).select(
            "doc_id", spark_partition_id(), F.round("score")
        )

    assert_rows(get_partition_assignments(0.0), get_partition_assignments(1e-12))
