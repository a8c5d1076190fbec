"""Predefined jobs that run the operators on a directory of Parquet tables. Each reports on every input row.

Large outputs (ids, archives, spans) are summarized as counts and digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wordodds.llm import (
    bpe,
    decontamination,
    embeddings,
    html,
    language,
    minhash,
    pii,
    token_store,
    warc,
)
from wordodds.llm.vocabulary import tokenizer_path
from wordodds.sources.tables import table_path
from wordodds.storage import scratch

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_input(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir`` with all its columns."""
    return spark.read.parquet(table_path(sf_dir, table))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language ID training. Null ids are also held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of its token ids and decoded text."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, tokenizer or tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_token_ids(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token files, then read back each document's offset, length and checksum."""
    output = output or scratch.new_scratch_path(spark, "tokens")
    docs = read_input(spark, sf_dir, "documents")
    token_store.write_texts(
        docs, output, tokenizer or tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    stored_tokens = token_store.read_token_store(spark, output, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train language prototypes on 80% of the documents and predict the language of every document."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    prototypes = language.learn_prototypes(docs.filter(~is_held_out()))
    predictions = language.predict_language(docs.drop("lang"), prototypes)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def extract_page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of every page, preserving its layout."""
    pages = html.extract_text(
        read_input(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def group_similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors with cosine similarity of at least 0.9, and report each vector's matches and cluster."""
    return embeddings.near_duplicate_vectors(read_input(spark, sf_dir, "embeddings"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles, and report each document's cluster."""
    return minhash.near_duplicate_classes(read_input(spark, sf_dir, "documents"))


def measure_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which benchmark items they match."""
    docs, benchmark = (
        read_input(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    reports = decontamination.find_contamination(docs, benchmark)
    return reports.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archive_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to an indexed WARC archive, then read back each record's metadata through the index."""
    output = output or scratch.new_scratch_path(spark, "archive")
    warc.write_archive(read_input(spark, sf_dir, "pages"), output)
    records = warc.read_records(warc.read_index(spark, output), output)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_RECORDS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS original
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN nullif(original, page_id) IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
"""


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def _count_of_kind(kind: str) -> Column:
    return (
        size(F.filter("spans", lambda span: span["kind"] == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def locate_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII in every document, returning counts and a digest of the base spans, plus a list of all spans."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    return pii.find_personal_data(docs, pii.learn_span_classifier(docs)).select(
        "doc_id",
        *(_count_of_kind(kind.name) for kind in pii.BASE_KINDS),
        sha2(_format_spans(F.filter("spans", lambda span: span["is_base"])), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )
