"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import gzip
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.comparison import assert_matches_sql, assert_rows
from tests.helpers import NO_FULL_BROADCAST_CONF, settings
from tests.llm.inputs import generate_random_words, get_shuffle_write_bytes
from wordodds.llm import queries, warc, warc_records
from wordodds.storage.local import create_local_dataframe

SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "http://a.example/1", LARGE),
    (9, "http://a.example/ü ?\r\nWARC-Type: fake", LARGE),
    (9, "http://a.example/ü ?\r\nWARC-Type: fake", LARGE),
    (None, None, LARGE),
    (2, "", SMALL),
    (3, None, SMALL),
    (4, "http://a.example/4", None),
    (5, "http://a.example/5", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (6, "http://a.example/6", "very long " * 400_000),
    *((-n, f"http://b.example/{n}", LARGE) for n in range(1, 80)),
]


@pytest.fixture(
    scope="module", params=[{}, NO_FULL_BROADCAST_CONF], ids=["broadcast", "shuffle"]
)
def archive(request, spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archive"
    pages = create_local_dataframe(
        spark, [(*page, 1, 2) for page in PAGES], f"{SCHEMA}, payload int, content int"
    )
    with settings(spark, request.param):
        warc.write_archive(
            pages, str(archive_dir), datetime(2025, 3, 1, tzinfo=UTC), file_bytes=3000
        )
    return archive_dir


def test_deduplicates_large_payloads(spark, archive):
    records = warc.read_records(warc.read_index(spark, str(archive)), str(archive))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 9
        expected.append(
            (
                page_id,
                len(payload),
                *(("revisit", 9, None) if is_revisit else ("response", None, payload)),
            )
        )
    assert_rows(
        records.select(
            "page_id", "payload_bytes", "record_type", "refers_to", "payload"
        ),
        expected,
    )


def test_read_pages_resolves_revisits_to_unselected_responses(spark, archive):
    filtered_index = warc.read_index(spark, str(archive)).where(
        "page_id IS NULL OR page_id BETWEEN 1 AND 5"
    )
    expected = [
        (page_id, url, html or "")
        for page_id, url, html in PAGES
        if page_id in (None, 1, 2, 3, 4, 5)
    ]
    assert_rows(warc.read_pages(filtered_index, str(archive)), expected)


def test_hot_payload_is_fetched_by_multiple_tasks_and_not_shuffled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "STRETCH_BYTES", 50_000)
    monkeypatch.setattr(warc, "TASK_BYTES", 200_000)
    pages = [
        (n, None, " ".join(generate_random_words(1000, n if n % 3 else 0)))
        for n in range(300)
    ]
    archive_dir = str(tmp_path / "archive")
    warc.write_archive(create_local_dataframe(spark, pages, SCHEMA), archive_dir)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    actual = (
        warc.read_pages(warc.read_index(spark, archive_dir), archive_dir)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert_rows([row[:-1] for row in actual], pages)
    assert max(Counter(row[-1] for row in actual).values()) < 75
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < sum(len(html) for *_, html in pages) / 10
    )


def test_files_can_be_read_sequentially_without_index(archive):
    headers = []
    for file in archive.glob("*.warc.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            headers.append(
                dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            )
            data = data[int(headers[-1]["Content-Length"]) + 4 :]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert len(headers) == len(PAGES) and {
        header["WARC-Date"] for header in headers
    } == {"2025-03-01T00:00:00Z"}
    assert all(
        header["WARC-Refers-To"] in response_ids
        for header in headers
        if header["WARC-Type"] != "response"
    )


def test_coalesces_nearby_ranges_into_one_request():
    ranges = [(0, 10), (10, 10), (10, 10), (24, 6), (40, 10), (50, 200), (250, 1)]
    expected = [ranges[:4], [(40, 10)], [(50, 200)], [(250, 1)]]
    assert list(warc.coalesce_ranges(ranges, max_gap=5, max_request=100)) == expected
    assert [
        len(group) for group in warc.coalesce_ranges([(7, 10)] * 25, max_request=100)
    ] == [10, 10, 5]


def test_parse_rejects_payload_digest_mismatch():
    record = warc_records.Record(
        1, "urn:page:1", "response", None, 3, "00" * 20, b"abc"
    )
    with pytest.raises(ValueError, match="digest"):
        warc_records.parse(warc_records.serialize(record, "2025-03-01T00:00:00Z"))


def test_empty_table_produces_empty_archive(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    warc.write_archive(create_local_dataframe(spark, [], SCHEMA), archive_dir)
    assert (
        warc.read_records(warc.read_index(spark, archive_dir), archive_dir).collect()
        == []
    )


def test_job_matches_reference_sql(spark, small_tables, tmp_path):
    create_local_dataframe(spark, PAGES, SCHEMA).toPandas().astype(
        {"page_id": "Int64"}
    ).to_parquet(tmp_path / "pages.parquet")
    for data_dir in (small_tables, str(tmp_path)):
        assert_matches_sql(
            queries.archive_pages(spark, data_dir),
            queries.ARCHIVED_RECORDS_SQL,
            data_dir,
        )
