"""Small test tables consisting mostly of edge cases. All text is synthetic, and much is intentionally malformed."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wordodds.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Daylight saving time starts later this night in the test session's time zone.
START = datetime(2025, 3, 8, 23, 30)
TICK = timedelta(microseconds=1)


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


# ECAT has one document but no tokens.
TRAIN_LINES = [
    (-7, "a.txt", "CCAT,CX01\tprofit rose, profit up"),
    (-1, "a.txt", None),
    (0, "a.txt", "no tab here"),
    (6, "a.txt", ""),
    (8, "b b+%.txt", "GCAT,GX01\tU.S. vote\tvote\x0bcafé"),
    (12, "b b+%.txt", "GCAT,GX01\tU.S. vote\tvote\x0bcafé"),
    (21, "b b+%.txt", "TOMCAT\tstocks up up 007 7 null"),
    (30, "007", "CCAT,CCAT MCAT,CX02\tProfit\u00a0stocks up"),
    (44, "007", "ccat\tweather rose"),
    (57, "007", "ECAT,EX01\t--- 中文 !!!"),
    (63, "007", "\tprofit vote unlabelled unlabelled"),
    (68, "007", "\tstocks\u2028up vote"),
    (79, "007", "\t"),
    (99, "007", " \tspace"),
    (100, "_only malformed", "ü"),
]
TEST_LINES = [
    (-3, "t1", "CCAT,CX01\tprofit profit rose"),
    (1, "t1", "ECAT,MCAT\tstocks up"),
    (2, "t1", "GCAT, <id>7\tU.S. TOMCAT vote"),
    (3, "t1", "GCAT\tzzz"),
    (4, "t1", "GCAT\tzzz"),
    (5, "t1", "MCAT\tzzz"),
    (6, "t1", "\tweather 007"),
    (7, "t1", "OTHER\u2028\tup up up up vote profit null 7"),
    (8, "t1", "CCAT\t" + "vote " * 600),
    (9, "t2", "MCAT\t???"),
    (10, "t3", None),
    (11, "t3", "tabless"),
]
CORPUS_FILES = [
    ("plain.txt", "CCAT\ta\tb\n\nno tab\n\tbody\nGCAT\t\n"),
    ("copy.txt", "CCAT\ta\tb\n\nno tab\n\tbody\nGCAT\t\n"),
    ("endings.txt", "\ufeffA\t1\r\nB\t2\rC\t3\u2028\x0b\x85\n\r\r\n\ufeffD\t4"),
    ("a b+c:d/e%20[1].gz", "MCAT\tx\r"),
    ("mark only", "\ufeff"),
    ("one blank line", "\n"),
    ("empty", ""),
    ("null", None),
    ("_SUCCESS", "CCAT\thidden\n"),
    ("_metadata", "CCAT\thidden\n"),
    ("_a=b", "CCAT\thidden\n"),
    (".hidden", "CCAT\thidden\n"),
]
FEED_DOCS = [
    (
        1,
        "wire",
        hours_after_start(-24),
        hours_after_start(0),
        "CCAT",
        "profit fresh fresh",
    ),
    (
        1,
        "wire",
        hours_after_start(-24),
        hours_after_start(0),
        "CCAT",
        "profit fresh fresh",
    ),
    (
        2,
        None,
        hours_after_start(-23) - TICK,
        hours_after_start(1),
        "GCAT,ECAT",
        "vote fresh rates",
    ),
    (3, "wire", None, hours_after_start(2), None, "stocks up novel"),
    (4, "wire", hours_after_start(50), hours_after_start(26), "", "profit"),
    (5, "wire", hours_after_start(2.5), hours_after_start(27), "ECAT", "rates fresh"),
    (6, "wire", hours_after_start(60), hours_after_start(60), "MCAT", None),
    (7, "wire", hours_after_start(99), hours_after_start(100), "other", "rates ???"),
    (
        1,
        "wire",
        hours_after_start(-24),
        hours_after_start(0),
        "CCAT",
        "profit fresh fresh",
    ),
    (5, "wire", hours_after_start(2.5), hours_after_start(27), "ECAT", "rates fresh"),
]
LABEL_CHANGES = [
    (10, 1, hours_after_start(0), "MCAT"),
    (12, 1, hours_after_start(48), "GCAT"),
    (11, 1, hours_after_start(48), "CCAT"),
    (12, 1, hours_after_start(48), "GCAT"),
    (20, 2, hours_after_start(49) + TICK, "ECAT, GCAT"),
    (21, 2, hours_after_start(2) - TICK, "GCAT"),
    (30, 3, hours_after_start(2) - TICK, "MCAT"),
    (50, 5, hours_after_start(30), None),
    (51, 5, hours_after_start(29), ""),
    (60, 6, hours_after_start(61), "CCAT"),
    (90, 999, hours_after_start(1), "CCAT"),
]
TOPIC_CODES = [
    *((name, None, None) for name in ("CCAT", "ECAT", "GCAT", "MCAT")),
    ("CX02", "CCAT", "second"),
    ("CX01", "CCAT", "first"),
    ("CX03", "CCAT", "without documents"),
    ("EX01", "ECAT", None),
    ("GX01", "GCAT", None),
    ("ZX01", "ZCAT", "of an unknown class"),
]
COUNT_LINES = [
    ("main", "part-0", "CCAT profit\t2"),
    ("main", "part-1", " CCAT  profit 3000000000 "),
    ("main", "part-0", "GCAT vote\t007"),
    ("main", "part-0", "GCAT null\t1"),
    ("main", "part-0", "MCAT 007\x0b999999999999999"),
    ("main", "part-0", "MCAT zero\t0"),
    ("main", "part-0", "MCAT long\t1000000000000000"),
    ("main", "part-0", "MCAT signed\t+1"),
    ("main", "part-0", "MCAT digits\t\u0661"),
    ("main", "part-0", "mcat lower\t1"),
    ("main", "part-0", None),
    ("007", "part-0", "CCAT profit\t5"),
    ("007", "part-0", "CCAT a\u00a0b\t5"),
    ("007", "part-0", "GCAT other\t4"),
    ("007", "part-0", "ECAT rates\t4"),
    ("all damaged", "part-0", "CCAT two fields\t1"),
    ("", "", "CCAT profit\t1"),
]
MODEL_COUNTERS = [
    ("main", "t1", "TOTALDOCUMENTS", 6),
    ("main", "t2", "TOTALDOCUMENTS", None),
    ("main", "t1", "UNIQUEWORDS", 5),
    ("main", "t1", "CCAT", 5),
    ("main", "t2", "CCAT", -2),
    ("main", "t1", "CCATWORDS", 3000000002),
    ("main", "t1", "GCATWORDS", 8),
    ("main", "t1", "MCATWORDS", None),
    ("007", "t1", "UNIQUEWORDS", 3),
    ("007", "t1", "CCATWORDS", 10),
    ("no counts", "t1", "UNIQUEWORDS", 1),
    ("also no counts", "t1", "UNIQUEWORDS", 2),
    ("no vocabulary", "t1", "TOTALDOCUMENTS", 4),
    ("negative", "t1", "UNIQUEWORDS", 4),
    ("negative", "t1", "GCAT", -1),
]
_SCORE_LINES = [
    "<labels>CCAT<id>1\tCCAT -12.0000004",
    "<labels>CCAT<id>1\tCCAT -12.0000004",
    "<labels>CCAT<id>1\tCCAT -13",
    "<labels>CCAT<id>1\tECAT -12.0000001",
    "<labels>GCAT<id>1\tMCAT -1.5E7",
    "<labels>GCAT<id>1\tGCAT -15000000",
    "<labels>MCAT, <id>7<id> 8 \tMCAT 2e-3",
    "<labels><id>\tECAT -0.5e+1",
    "<labels>ü\u2028😀<id>007\tGCAT 0",
    "<labels>CCAT<id>2\tCCAT 1e999",
    "<labels>CCAT<id>2\tCCAT NaN",
    "<labels>CCAT<id>2\tCCAT -3,25",
    "<labels>CCAT<id>2\tCCAT -3.",
    "<labels>CCAT<id>2\tCCAT +3",
    "<labels>CCAT<id>2\tCCAT -3 ",
    "<labels>CCAT<id>2\tCCAT -3\u2028",
    "<labels>CCAT\t<id>2\tCCAT -3",
    "<labels>CCAT<id>2\tXCAT -3",
    "<labels>CCAT\tCCAT -3",
    "",
    None,
]
_RUN_LINES = [
    *(("night/ly", f"part {i % 2}", line) for i, line in enumerate(_SCORE_LINES)),
    ("007", "_part", "<labels>CCAT<id>1\tCCAT -1"),
    ("007", "_part", "<labels>GCAT<id>1\tECAT -1"),
    ("Twin", "part", "<labels>CCAT<id>1\tCCAT -2"),
    ("apart", "part", "<labels>CCAT<id>99\tCCAT -2"),
    ("all damaged", "part", "cut"),
]
DOCUMENTS = [
    (-5, "the cat", "en"),
    (-4, "the dog\nthe cat", "en"),
    (0, "der Hund", "de"),
    (1, "der Hund", "de"),
    (2, "le chat", "fr"),
    (3, None, "es"),
    (4, "unknown", None),
    (5, None, "fr"),
    (10, "le ???", None),
    (15, "chat", "french"),
]
LABELS = [
    (-5, 1, None),
    (-4, 1, 0),
    (1, 0, 1),
    (2, None, 1),
    (5, 0, 0),
    (10, 0, 1),
    (77, 1, 1),
]

TABLES = {
    "train_lines": TRAIN_LINES,
    "test_lines": TEST_LINES,
    "corpus_files": CORPUS_FILES,
    "feed_docs": FEED_DOCS,
    "label_changes": LABEL_CHANGES,
    "topic_codes": TOPIC_CODES,
    "count_lines": COUNT_LINES,
    "model_counters": MODEL_COUNTERS,
    "token_score_lines": [("part", line) for line in _SCORE_LINES],
    "score_lines": _RUN_LINES,
    "prediction_lines": _RUN_LINES,
    "documents": DOCUMENTS,
    "labels": LABELS,
}


def write_table(name: str, rows: list[tuple], path: Path | str) -> None:
    """Write rows to a single Parquet file using the named table's declared schema."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **overrides: list[tuple]) -> str:
    """Write all tables, replacing the rows of any named in ``overrides``, and return the directory path."""
    for name, rows in (TABLES | overrides).items():
        write_table(name, rows, table_path(str(data_dir), name))
    return str(data_dir)
