"""Read and write indexed WARC archives.

An archive is a directory of ``.warc.gz`` files plus a Parquet ``index`` with each record's file, offset, length, URL
and digest. Spark commits the index last, and only indexed files belong to the archive, so failed or retried tasks are
safe. To read, select index rows with any filter or join. Their byte ranges are sorted, and nearby ranges are coalesced
into a single request.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from wordodds.llm import warc_records
from wordodds.llm.support.arrays import batch_ranges, lengths_to_offsets
from wordodds.llm.support.joins import skew_aware_join, group_size, store
from wordodds.llm.support.output import AtomicTaskFile, create_folder, open_input
from wordodds.llm.support.tasks import SLICE_SIZE, Columns, iter_rows, map_partitions
from wordodds.llm.warc_records import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    Record,
    target_uri,
)
from wordodds.storage import files, scratch

MIN_REVISIT_BYTES = 1000
# A task rolls over to a new file once the current one reaches this many bytes or records.
FILE_BYTES = 1 << 30
FILE_RECORDS = 100_000

# Ranges up to MAX_GAP_BYTES apart are coalesced into requests of up to MAX_REQUEST_BYTES. Records in the same
# STRETCH_BYTES-sized file split go to the same task.
MAX_GAP_BYTES = 64 << 10
MAX_REQUEST_BYTES = 2 << 20
STRETCH_BYTES = 4 << 20
# Target number of compressed bytes per read task.
TASK_BYTES = 64 << 20

INDEX_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "offset bigint, length bigint, file string"
)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``(page_id, url, payload)`` plus, for duplicate payloads, the canonical page's ID and URL."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    df = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(col("url").cast("string")),
        payload,
    )
    df = df.toDF("page_id", "url", "payload")
    # Join on SHA-256, which unlike SHA-1 has no known collisions. Small payloads get a per-page key to avoid hot keys.
    is_large = octet_length("payload") >= min_revisit_bytes
    page_key = xxhash64("page_id", "url").cast("string")
    df = df.withColumn(
        "content", when(is_large, sha2("payload", 256)).otherwise(page_key)
    )

    canonical_page = F.max(struct("page_id", "url")).alias("last")
    duplicates = (
        df.filter(is_large).groupBy("content").agg(group_size(), canonical_page)
    )
    duplicates = duplicates.filter("n_rows > 1").select(
        "content", "n_rows", "last.page_id", "last.url"
    )
    duplicates = store(
        duplicates.toDF("content", "n_rows", "original_id", "original_url")
    )
    if duplicates.is_small:
        joined_df = df.join(duplicates.join_side, "content", "left")
    else:
        joined_df = skew_aware_join(df, duplicates.rows, "content", "page_id")
    return joined_df.select("page_id", "url", "payload", "original_id", "original_url")


def _serialize_pages(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[tuple[tuple, bytes]]:
    """Yield the leading index columns and the compressed WARC record for each page."""
    for page_id, url, payload, original_id, original_url in iter_rows(
        batches, "payload"
    ):
        digest = hashlib.sha1(payload).hexdigest()
        record = Record(
            page_id,
            target_uri(page_id, url),
            RESPONSE,
            None,
            len(payload),
            digest,
            payload,
        )
        if original_id not in (None, page_id):
            record = record._replace(
                record_type=REVISIT, refers_to=original_id, payload=None
            )
        index_entry = (
            page_id,
            url,
            record.record_type,
            record.refers_to,
            record.payload_bytes,
            digest,
        )
        yield index_entry, warc_records.serialize(
            record, date, target_uri(original_id, original_url)
        )


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row, plus the index, to a new directory.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest ID is written as the response, and the others as revisits that refer to it.
    Rows tied for that ID, such as duplicate rows, are all responses; null IDs sort lowest. A page without a URL gets a
    ``urn:page:`` target URI. Records are timestamped with ``captured_at`` (default: now). Empty input produces an
    empty index. Extra columns are ignored.

    Pages are only shuffled if the table of duplicate payloads exceeds the broadcast limit.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archive_dir = create_folder(pages.sparkSession, path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        record_iter = _serialize_pages(batches, date)
        for file_index, first_record in enumerate(record_iter):
            index_entries = []
            with AtomicTaskFile(archive_dir, file_index, ".warc.gz") as file:
                for entry, gzip_member in islice(
                    chain([first_record], record_iter), FILE_RECORDS
                ):
                    index_entries.append(
                        (*entry, file.append(gzip_member), len(gzip_member))
                    )
                    if file.size >= file_bytes:
                        break
            yield *zip(*index_entries), [file.name] * len(index_entries)

    index_df = map_partitions(
        _with_revisit_targets(pages, min_revisit_bytes), write_files, INDEX_SCHEMA
    )
    index_df.write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive's index with schema `INDEX_SCHEMA`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def coalesce_ranges[Range: Sequence](
    ranges: Iterable[Range],
    max_gap: int = MAX_GAP_BYTES,
    max_request: int = MAX_REQUEST_BYTES,
) -> Iterator[list[Range]]:
    """Group sorted ``(offset, length, ...)`` byte ranges so that each group can be fetched in one request.

    Duplicate ranges count towards ``max_request`` every time they occur, which keeps group size bounded.
    """
    group, prev_end, request_size = [], 0, 0
    for byte_range in ranges:
        offset, length = byte_range[:2]
        gap = max(offset - prev_end, 0)
        if group and (gap > max_gap or request_size + gap + length > max_request):
            yield group
            group = []
        request_size = request_size + gap + length if group else length
        prev_end = offset + length
        group.append(byte_range)
    if group:
        yield group


def _fetch_record_batches(
    batches: Iterator[pa.RecordBatch], archive_dir: str
) -> Iterator[list[tuple[Record, tuple]]]:
    """Fetch sorted ``(file, offset, length, ...)`` ranges, yielding a list of (record, extra columns) per request."""
    for file_name, entries in groupby(
        iter_rows(batches, "file"), key=lambda entry: entry[0]
    ):
        with open_input(f"{archive_dir}/{file_name}") as file:
            for group in coalesce_ranges(entry[1:] for entry in entries):
                start = group[0][0]
                data = file.read_at(sum(group[-1][:2]) - start, start)
                records_by_offset = {
                    offset: warc_records.parse(
                        data[offset - start : offset - start + length]
                    )
                    for offset, length in {entry[:2] for entry in group}
                }
                yield [(records_by_offset[entry[0]], entry[2:]) for entry in group]


def _partition_for_reading(ranges: DataFrame, n_bytes: int, *salt: Column) -> DataFrame:
    """Size partitions by the ``n_bytes`` to be read. Spark would otherwise size them by the much smaller index rows."""
    n_partitions = max(
        ranges.sparkSession.sparkContext.defaultParallelism, n_bytes // TASK_BYTES
    )
    split_index = floor(col("offset") / STRETCH_BYTES)
    return ranges.repartition(
        n_partitions, "file", split_index, *salt
    ).sortWithinPartitions("file", "offset")


def read_records(index_df: DataFrame, path: str) -> DataFrame:
    """Fetch the record for each row of ``index_df``, as `RECORD_SCHEMA`. All values are read from the WARC files.

    Response payloads are validated against their digests, and a corrupt record fails the job.
    """
    spark = index_df.sparkSession
    archive_dir = files.qualify_path(spark, path)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            list(zip(*(record for record, _ in group)))
            for group in _fetch_record_batches(batches, archive_dir)
        )

    ranges = _partition_for_reading(
        index_df.select("file", "offset", "length"),
        files.size_in_bytes(spark, archive_dir),
    )
    return map_partitions(ranges, fetch_records, RECORD_SCHEMA)


def read_pages(index_df: DataFrame, path: str) -> DataFrame:
    """Return ``(page_id, url, html)`` for each row of ``index_df``, resolving revisits to their response's payload.

    Revisits are resolved using the index, so payloads are never shuffled. Revisits of a heavily referenced response
    are salted across multiple tasks, each of which fetches the response independently.
    """
    spark = index_df.sparkSession
    archive_dir = files.qualify_path(spark, path)

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in _fetch_record_batches(batches, archive_dir):
            payload_offsets = lengths_to_offsets(
                [record.payload_bytes for record, _ in group]
            )
            for start, stop in batch_ranges(payload_offsets, SLICE_SIZE):
                yield list(
                    zip(
                        *((*page, record.payload) for record, page in group[start:stop])
                    )
                )

    join_key = struct(
        coalesce("refers_to", "page_id").alias("page_id"), "payload_digest"
    ).alias("holder")
    requested = index_df.select("page_id", "url", join_key)
    responses = read_index(spark, path).filter(col("record_type") == RESPONSE)
    locations = responses.groupBy(join_key).agg(
        F.min(struct("file", "offset", "length", "payload_bytes")).alias("place")
    )
    lookup = (
        requested.groupBy("holder")
        .agg(group_size())
        .join(locations, "holder")
        .select("holder", "n_rows", "place.*")
    )
    lookup, totals = scratch.materialize_with_totals(
        lookup, size=F.sum(col("n_rows") * col("length"))
    )

    n_salt_buckets = (
        floor((col("n_rows") - 1) * col("payload_bytes") / STRETCH_BYTES) + 1
    )
    salt = pmod(xxhash64("page_id", "url"), n_salt_buckets)
    ranges = _partition_for_reading(
        skew_aware_join(requested, lookup, "holder", "page_id"),
        totals["size"] or 0,
        salt,
    )
    ranges = ranges.select("file", "offset", "length", "page_id", "url")
    pages = map_partitions(
        ranges, fetch_pages, "page_id bigint, url string, html binary"
    )
    return pages.withColumn("html", col("html").cast("string"))
