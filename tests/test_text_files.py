"""Tests for reading text files: line endings, line numbers, byte offsets and synthetic malformed lines."""

import gzip
import random
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.comparison import assert_rows
from tests.helpers import executed_plans, settings, write_files
from wordodds import MalformedLineError, read_corpus
from wordodds.plans.ingest import ingest_corpus
from wordodds.sources import text as text_files
from wordodds.sources.corpus import open_corpus, read_document_positions
from wordodds.sources.text import (
    numbered_lines,
    read_lines,
    read_numbered_lines,
    read_lines_with_offsets,
)

BOM = "\N{BYTE ORDER MARK}"
SPLIT_BYTES = 300


def expected_line_positions(file_name: str, text: str) -> list[tuple]:
    """Return the file name, line number, byte offset and text of each line."""
    rows, offset = [], 0
    for number, line in enumerate(
        re.findall(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", "" if text == BOM else text), 1
    ):
        rows.append((file_name, number, offset, line.rstrip("\r\n")))
        offset += len(line.encode())
    return rows


@pytest.fixture(scope="module")
def texts() -> dict[str, str]:
    rng = random.Random(0)
    fragments = [
        "CCAT\t",
        "word ",
        "é中😀",
        "\x85\N{LINE SEPARATOR}",
        "\n",
        "\r",
        "\r\n",
        "x" * 90,
    ]
    random_texts = {
        f"{i}.txt": BOM * (i % 2) + "".join(rng.choices(fragments, k=60))
        for i in range(6)
    }
    return random_texts | {
        "twin a+b%.txt": random_texts["1.txt"],
        "empty": "",
        "mark": BOM,
        "blank": BOM + "\n",
        "cr": "a\rb\r",
        "split inside crlf": "x" * (SPLIT_BYTES - 1) + "\r\nnext\n",
        "split after ending": "x" * (SPLIT_BYTES - 1) + "\n\nnext",
        "split inside character": "x" * (SPLIT_BYTES - 1) + "中\nnext",
        "line across splits": BOM + "x" * (3 * SPLIT_BYTES) + "\nnext",
    }


@pytest.mark.parametrize("split_bytes", [SPLIT_BYTES, 2**20])
def test_line_numbers_and_offsets_do_not_depend_on_split_size(
    spark, tmp_path, texts, split_bytes
):
    folder = write_files(tmp_path, texts)
    expected = [
        row
        for name, text in texts.items()
        for row in expected_line_positions(name, text)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        numbered_df = read_numbered_lines(spark, folder)
        offsets_df = read_lines_with_offsets(spark, folder)
        with numbered_lines(spark, folder, flagged=col("line") == "next") as (
            unmaterialized_df,
            n_flagged,
        ):
            assert_rows(unmaterialized_df, numbered_df)
    assert n_flagged == 4
    assert_rows(
        numbered_df,
        [(name, number, line.removeprefix(BOM)) for name, number, _, line in expected],
    )
    assert_rows(
        offsets_df,
        [
            (name, number, offset, f"{name}:{offset}", line)
            for name, number, offset, line in expected
        ],
    )


def test_line_numbers_continue_across_part_files(spark, tmp_path):
    parts = {
        "file_name=007/part-1": "GCAT\tc\n",
        "file_name=007/part-0": "CCAT\té\nno tab\n",
        "file_name=b/part-0": "\t",
    }
    expected = [
        ("007", 1, 0, "007:0", "CCAT"),
        ("007", 2, 8, "007:8", None),
        ("007", 3, 15, "007:15", "GCAT"),
        ("b", 1, 0, "b:0", ""),
    ]
    assert_rows(read_document_positions(spark, write_files(tmp_path, parts)), expected)


@pytest.mark.parametrize("lines_per_part", [1, 4])
def test_leading_bom_is_preserved_at_part_file_boundaries(
    spark, tmp_path, lines_per_part
):
    parts = {
        f"file_name=a/part-{n}": f"{BOM}CCAT\tx\n" * lines_per_part
        for n in range(8 // lines_per_part)
    }
    expected = [("a", n + 1, 10 * n, f"a:{10 * n}", f"{BOM}CCAT") for n in range(8)]
    assert_rows(read_document_positions(spark, write_files(tmp_path, parts)), expected)


def test_large_file_with_cr_endings_is_read_in_splits(
    spark, tmp_path, texts, monkeypatch
):
    monkeypatch.setattr(text_files, "LARGE_FILE_BYTES", SPLIT_BYTES)
    monkeypatch.setattr(text_files, "PROBED_BYTES", 50)
    cr_text = "CCAT\tan old line\r" * 60
    contents = {
        "cr a%.txt": cr_text,
        "marked": BOM + cr_text + "end",
        "patched": cr_text + texts["0.txt"] + "\r\n\r\n\n" + cr_text,
    }
    contents["lf"] = cr_text.replace("\r", "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}):
        offsets_df = read_lines_with_offsets(spark, write_files(tmp_path, contents))
    expected = [
        row
        for name, text in contents.items()
        for row in expected_line_positions(name, text)
    ]
    assert_rows(offsets_df.drop("position_id"), expected)
    stored_df = (
        spark.read.schema("split bigint, row bigint")
        .parquet(*offsets_df.inputFiles())
        .filter("row IS NOT NULL")
    )
    assert max(count for _, count in stored_df.groupBy("split").count().collect()) < 40


def test_ids_without_line_numbers_are_unique_across_splits(spark, tmp_path):
    folder = write_files(
        tmp_path,
        dict.fromkeys(
            ["file_name=a/part-0", "file_name=a/part-1"], "CCAT\tsame\n" * 100
        ),
    )
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}
    ), open_corpus(spark, folder) as corpus:
        assert corpus.select("doc_id").distinct().count() == 200


@pytest.mark.parametrize("is_read", [True, False])
def test_malformed_lines_are_quarantined_even_if_no_valid_line_is_read(
    spark, tmp_path, is_read
):
    with open_corpus(
        spark,
        write_files(tmp_path / "in", {"a": "no tab"}),
        set_aside=f"{tmp_path}/aside",
    ) as corpus:
        assert not is_read or corpus.groupBy("labels").count().collect() == []
    assert_rows(spark.read.parquet(f"{tmp_path}/aside").select("line"), [("no tab",)])


def test_identical_lines_in_identical_files_get_unique_ids(spark, tmp_path):
    folder = write_files(
        tmp_path, dict.fromkeys(["day=1/part", "day=2/part"], "CCAT\tsame\n" * 2)
    )
    ids = [f"day={day}/part:{line}" for day in (1, 2) for line in (1, 2)]
    assert_rows(
        read_corpus(spark, folder), [(doc_id, "CCAT", "same") for doc_id in ids]
    )


def test_read_lines_skips_hidden_files_and_decompresses_gzip(spark, tmp_path):
    write_files(
        tmp_path,
        dict.fromkeys(["_SUCCESS", "_metadata", "_a=b", ".hidden"], "hidden\n"),
    )
    (tmp_path / "news.gz").write_bytes(gzip.compress(b"packed\n"))
    assert_rows(read_lines(spark, str(tmp_path)), [("news.gz", "packed")])


def test_ingestion_quarantines_malformed_lines(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a": "CCAT\ta\tb\n\nno tab\r\n\t"})
    expected = [
        ("a", 1, "ok", "CCAT", "a\tb"),
        ("a", 2, "malformed", None, None),
        ("a", 3, "malformed", None, None),
        ("a", 4, "ok", "", ""),
    ]
    with executed_plans(spark) as plans:
        assert_rows(
            ingest_corpus(spark, f"{folder}/a", str(tmp_path / "out")), expected
        )
    assert sum("FileScan text" in plan for plan in plans) == 2
    malformed_df = spark.read.parquet(str(tmp_path / "out/status=malformed"))
    assert_rows(
        malformed_df.select("file_name", "line_number", "line"),
        [("a", 2, ""), ("a", 3, "no tab")],
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest_corpus(spark, folder, str(tmp_path / "out"))


def test_strict_ingestion_reports_malformed_line_and_writes_nothing(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"good": "CCAT\ta\n", "bad": "CCAT\ta\nno tab\n"}
    )
    with pytest.raises(MalformedLineError, match='"bad","line_number":2'):
        ingest_corpus(spark, folder, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()
    assert (
        ingest_corpus(
            spark, f"{folder}/good", str(tmp_path / "out"), strict=True
        ).count()
        == 1
    )
