"""From raw documents to token ids: language ID, near-duplicate removal, decontamination, redaction and encoding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes all input
rows. All stages but the last preserve the input columns, including extra ones. Empty input produces empty output.

Usage: spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from wordodds.llm import bpe, decontamination, language, minhash, pii
from wordodds.llm.queries import WORD_TOKENIZER, is_held_out, read_input
from wordodds.llm.vocabulary import tokenizer_path
from wordodds.storage import scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no corpus language; fill in a null ``lang``."""
    return language.filter_identified_documents(
        docs, language.learn_prototypes(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest id. Rows with no words or a null id are all kept."""
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap ``benchmark`` passages. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Rows with no PII or null text are unchanged."""
    return pii.redact(docs, pii.learn_span_classifier(docs), length="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``lang``, ``source``, ``n_tokens``, ``token_ids`` and the decoded text.

    Null or empty text produces no tokens.
    """
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "lang", "source", "text"), tokenizer_path(WORD_TOKENIZER)
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to Parquet and read by the next."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch.new_scratch_path(spark, name)
        with scratch.scope(spark):
            docs = scratch.write_table(stage(spark, docs, sf_dir), output_path)
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(SparkSession.builder.getOrCreate(), tables).write.parquet(output)
