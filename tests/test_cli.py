"""Tests for CLI commands other than the end-to-end run."""

import pytest

from tests import odd_rows, samples
from tests.comparison import assert_rows
from tests.helpers import (
    snapshot_model,
    corpus_text,
    part_files,
    settings,
    write_files,
    written_lines,
)
from wordodds import load_model
from wordodds.cli import main
from wordodds.streaming.label_check import DelayedLabelCheck
from wordodds.streaming.monitoring import FeedClassifier


@pytest.fixture
def command(spark, tmp_path):
    """Yield a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    write_files(
        tmp_path,
        {
            "train/a.txt": corpus_text(samples.TRAINING),
            "test.txt": corpus_text(samples.TEST),
        },
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield lambda command_line: main(
            [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
        )


def test_individual_commands_match_full_run(spark, tmp_path, command, capsys):
    command("ingest @train @table")
    command("train @train @model")
    command("classify @model @test.txt @classified --num-files 2")
    command("evaluate @classified/predictions @evaluated")
    assert capsys.readouterr().out.endswith(f"predictions: {samples.REPORT}\n")
    assert spark.read.parquet(f"{tmp_path}/table/status=ok").count() == len(
        samples.TRAINING
    )


def test_each_stage_runs_standalone_from_previous_stage_text_output(
    tmp_path, command, capsys
):
    command("count @train @model --num-files 2")
    command("score-tokens @model/counts @model/counters @test.txt @scored")
    command("sum-token-scores @scored/token_scores @model/counters @summed")
    command("pick-best @summed/scores @picked")
    command("evaluate @picked/predictions @evaluated")
    assert capsys.readouterr().out.endswith(f"{samples.REPORT}\n")
    assert "UNIQUEWORDS\t9" in written_lines(tmp_path / "model/counters")

    command(
        "classify-by-counts @model/counts @model/counters @test.txt @direct --line-numbers"
    )
    assert written_lines(tmp_path / "direct/predictions")[0].startswith(
        "<labels>CCAT<id>test.txt:1\tCCAT -5.13872"
    )
    command("run-stages @train @test.txt @staged 3")
    assert capsys.readouterr().out.endswith(f"{samples.REPORT}\n")
    assert len(part_files(tmp_path / "staged/token_scores")) == 3


def test_runs_builtin_queries_and_loads_text_output(spark, tmp_path, command):
    odd_rows.write_tables(tmp_path)
    write_files(
        tmp_path,
        {"tokens/part": "<labels>GCAT<id>0\tGCAT -1\n<labels>GCAT<id>0\tCCAT -9\n"},
    )
    command("query save_term_counts @ @saved --num-files 5")
    assert len(part_files(tmp_path / "saved/counts")) == 5
    with pytest.raises(SystemExit, match="no number of files"):
        command("query vocabulary_size @ @sized --num-files 5")
    command("load-counts @saved/counts @loaded")
    command("sum-token-scores @tokens @saved/counters @summed")
    command("pick-best @summed/scores @picked")
    command("load-scores @picked/predictions @final")
    read_parquet = spark.read.parquet
    assert_rows(
        read_parquet(f"{tmp_path}/loaded/counts").drop("model_name"),
        read_parquet(f"{tmp_path}/saved/result").drop("line"),
    )
    assert_rows(
        read_parquet(f"{tmp_path}/final/scores").select("doc_id", "class"),
        [("0", "GCAT")],
    )


def test_update_is_idempotent(spark, tmp_path, command, news_model, capsys):
    for _ in range(2):
        command("update @store monday @train")
    assert (
        capsys.readouterr().out == "monday: applied\nmonday: applied before, skipped\n"
    )
    assert snapshot_model(load_model(spark, f"{tmp_path}/store")) == snapshot_model(
        news_model
    )


def test_streaming_commands_process_available_data_and_stop(
    tmp_path, command, news_model
):
    for table in ("feed_docs", "label_changes"):
        (tmp_path / table).mkdir()
        odd_rows.write_table(
            table, odd_rows.TABLES[table], tmp_path / table / "rows.parquet"
        )
    command("stream-train @train @store")
    command("stream-feed classify @store @feed_docs @live")
    command("stream-label-check @store @feed_docs @label_changes @checked")
    assert FeedClassifier(news_model, f"{tmp_path}/live").read().count() == 6
    assert DelayedLabelCheck(news_model, f"{tmp_path}/checked").read().count() == 4


def test_query_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "confusion_matrix\n      Documents by gold class" in capsys.readouterr().out
