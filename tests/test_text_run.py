"""Tests for the pipeline whose stages exchange only text files. The corpus and malformed lines are synthetic."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests import samples
from tests.comparison import assert_rows
from tests.helpers import corpus_text, executed_plans, part_files, write_files
from wordodds import NEWS_CLASSES
from wordodds.plans.text_run import run_text_pipeline, summarize_stages
from wordodds.sources.layouts import aggregate_score_lines, parse_score_lines
from wordodds.storage.local import create_local_dataframe
from wordodds.storage.scratch import scope


def test_token_score_output_is_complete_and_compresses_well(spark, tmp_path):
    document = "CCAT\t" + "profit unseen " * 3000 + "\n"
    write_files(
        tmp_path,
        {
            "train": corpus_text(samples.TRAINING),
            "test/a": document,
            "test/b": document,
        },
    )
    run_text_pipeline(
        spark, f"{tmp_path}/train", f"{tmp_path}/test", f"{tmp_path}/run", num_files=3
    )

    output_files = part_files(tmp_path / "run/token_scores")
    assert len(output_files) == 3
    assert sum(file.stat().st_size for file in output_files) < len(document)
    line_counts = Counter(
        line
        for file in output_files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    )
    # The two tokens have different scores in only one class.
    assert sorted(line_counts.values()) == [3000] * 4 + [6000] * 6
    summary = summarize_stages(spark, f"{tmp_path}/run").filter(
        "stage = 'token_scores'"
    )
    expected = [(name, 12000, 2, 12000 * (name == "CCAT")) for name in NEWS_CLASSES]
    assert_rows(summary.select("class", "n_lines", "n_keys", "n_matching"), expected)


def test_scores_repeated_across_documents_compress_well(spark, tmp_path):
    rng = random.Random(0)
    words = [f"word{i}" for i in range(1000)]
    train_text = "".join(
        f"{name}\t{' '.join(rng.choices(words, range(1000), k=200_000))}\n"
        for name in NEWS_CLASSES
    )
    test_text = "".join(
        f"{rng.choice(NEWS_CLASSES)}\t{' '.join(rng.sample(words, 100))}\n"
        for _ in range(1500)
    )
    write_files(tmp_path, {"train": train_text, "test": test_text})
    run_text_pipeline(
        spark, f"{tmp_path}/train", f"{tmp_path}/test", f"{tmp_path}/run", num_files=1
    )

    (output_file,) = part_files(tmp_path / "run/token_scores")
    scores = [
        float(line.rpartition(b" ")[2])
        for line in gzip.decompress(output_file.read_bytes()).splitlines()
    ]
    assert output_file.stat().st_size < 5 * len(scores)
    summary = (
        summarize_stages(spark, f"{tmp_path}/run")
        .filter("stage = 'token_scores'")
        .collect()
    )
    assert [(row.n_lines, row.n_keys) for row in summary] == [(150_000, 1500)] * 4
    assert sum(row.value_sum for row in summary) == pytest.approx(
        sum(scores), rel=1e-12
    )


def test_pipeline_and_summary_read_token_scores_once(spark, tmp_path):
    write_files(
        tmp_path,
        {"train": corpus_text(samples.TRAINING), "test": corpus_text(samples.TEST)},
    )
    with executed_plans(spark) as plans, scope(spark):
        sums = run_text_pipeline(
            spark, f"{tmp_path}/train", f"{tmp_path}/test", f"{tmp_path}/run"
        )
    summary = summarize_stages(spark, f"{tmp_path}/run", token_sums=sums)

    assert sum(plan.count("MapInArrow") for plan in plans) == 1
    folders = {
        name.split("/")[-2]
        for name in summary.inputFiles()
        if f"{tmp_path}/run/" in name
    }
    assert folders == {"counts", "scores", "predictions"}
    counts = summary.filter("stage = 'token_scores'").select(
        "class", "n_lines", "n_keys", "n_matching"
    )
    assert_rows(
        counts,
        [
            ("CCAT", 11, 6, 3),
            ("ECAT", 11, 6, 2),
            ("GCAT", 11, 6, 5),
            ("MCAT", 11, 6, 2),
        ],
    )


@pytest.mark.parametrize(
    "test",
    [
        pytest.param(
            "CCAT\tprofit up up\n" * 2
            + "\tno labels\nno tab\n\nMCAT\t\nGCAT<id> ü\tvote\n",
            id="odd lines",
        ),
        pytest.param("MCAT\t???\n", id="no tokens"),
    ],
)
def test_summary_from_token_sums_matches_summary_from_files(spark, tmp_path, test):
    write_files(
        tmp_path,
        {"train": corpus_text(samples.TRAINING), "test/a": test, "test/b": test},
    )
    sums = run_text_pipeline(
        spark, f"{tmp_path}/train", f"{tmp_path}/test", f"{tmp_path}/run", num_files=3
    )
    assert_rows(
        summarize_stages(spark, f"{tmp_path}/run", token_sums=sums),
        summarize_stages(spark, f"{tmp_path}/run"),
    )


def test_preaggregated_score_lines_validate_and_sum_like_raw_lines(spark):
    prefixes = [
        "<labels>a ü<id>1\tCCAT ",
        "<labels><id>\tGCAT ",
        "<labels><id>1\tXCAT ",
        "<labels><id>1\tCCAT",
        " ",
        "",
    ]
    scores = [
        "-1.5",
        "-1.5",
        "2E3",
        "007",
        "1e-999",
        "1e999",
        "NaN",
        "+1",
        "1.",
        "1d",
        " 1",
        "1 ",
        "",
    ]
    lines = create_local_dataframe(
        spark,
        [(prefix + score,) for prefix in prefixes for score in scores],
        "line string",
    )
    raw, aggregated = (
        parse_score_lines(df, NEWS_CLASSES)
        for df in (lines, aggregate_score_lines(lines))
    )
    key_columns = ["labels", "doc_id", "class"]
    expected = raw.valid.groupBy(key_columns).agg(
        count("*").alias("n_lines"), F.sum("score").alias("score_sum")
    )
    assert_rows(aggregated.valid.select(*key_columns, "n_lines", "score_sum"), expected)
    assert (
        sum(row.n_lines for row in aggregated.rejected.collect())
        == raw.rejected.count()
        == 67
    )
