"""End-to-end tests for the pipeline and CLI: outputs, failure handling and resuming interrupted runs."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests import samples
from tests.comparison import assert_rows
from tests.helpers import (
    snapshot_model,
    corpus_text,
    executed_plans,
    part_files,
    write_files,
    written_lines,
)
from wordodds import MalformedLineError, load_model, train_and_evaluate
from wordodds.cli import main
from wordodds.plans.full_run import Run, RunArguments
from wordodds.storage import files

EXPECTED_RECORD_COUNTS = [
    ("model", 12),
    ("scores", 24),
    ("predictions", 6),
    ("evaluation", 3),
]


class SimulatedCrash(Exception):
    pass


class RunWithScoringCrash(Run):
    def compute_scores(self, test_df):
        return super().compute_scores(test_df).filter("class = 'GCAT'")

    def write_scores(self, output_dir):
        super().write_scores(output_dir)
        raise SimulatedCrash


@pytest.fixture
def arguments(tmp_path) -> RunArguments:
    train_files = {
        "a.txt": corpus_text(samples.TRAINING[:3]),
        "b.txt": corpus_text(samples.TRAINING[3:]),
    }
    write_files(tmp_path, {"test.txt": corpus_text(samples.TEST)})
    return RunArguments(
        write_files(tmp_path / "train", train_files),
        str(tmp_path / "test.txt"),
        num_files=2,
    )


def modification_times(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_run_writes_model_and_predictions_and_rejects_rerun(
    spark, tmp_path, arguments, news_model, capsys
):
    base = tmp_path / "base"
    command = ["run", arguments.train_path, arguments.test_path, str(base), "2"]
    main(command)
    assert capsys.readouterr().out == samples.REPORT + "\n"
    assert snapshot_model(load_model(spark, str(base / "model"))) == snapshot_model(
        news_model
    )
    assert len(part_files(base / "output")) == 2
    assert written_lines(base / "output")[0].startswith(
        "<labels>CCAT<id>test.txt:0:1\tCCAT -5.13872"
    )

    mtimes_before = modification_times(base)
    with pytest.raises(SystemExit, match="already finished"):
        main(command)
    assert modification_times(base) == mtimes_before


def test_interrupted_run_resumes_from_completed_stages(spark, tmp_path, arguments):
    base = tmp_path / "base"
    with pytest.raises(SimulatedCrash):
        RunWithScoringCrash(spark, str(base), arguments).execute()
    assert sorted(path.name for path in base.iterdir()) == ["model", "run"]
    model_mtimes = modification_times(base / "model")

    with pytest.raises(ValueError, match="other arguments"):
        Run(spark, str(base), replace(arguments, num_files=3)).execute()
    run = Run(spark, str(base), arguments)
    assert run.execute() == {
        "model": True,
        "scores": False,
        "predictions": False,
        "evaluation": False,
    }
    assert modification_times(base / "model") == model_mtimes
    assert_rows(run.records(), EXPECTED_RECORD_COUNTS)
    assert_rows(run.evaluation(), [(3, 6, 0.5, samples.REPORT)])


@pytest.mark.parametrize(
    ("stage", "n_copied"), [("predictions", 0), ("model", 2), ("evaluation", 1)]
)
def test_completed_stage_is_reused_after_interrupted_rename(
    spark, tmp_path, arguments, monkeypatch, stage, n_copied
):
    run = Run(spark, str(tmp_path / "base"), arguments)
    original_rename = files.rename

    def crash_after_partial_copy(session, source, target):
        if target != run.folder(stage):
            return original_rename(session, source, target)
        for file in sorted(Path(source).rglob("part-*"))[:n_copied]:
            target_file = target / file.relative_to(source)
            target_file.parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(file, target_file)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "rename", crash_after_partial_copy)
        run.execute()
    reused = run.execute()
    assert list(reused.values()) == [i <= list(reused).index(stage) for i in range(4)]
    assert_rows(run.records(), EXPECTED_RECORD_COUNTS)


@pytest.mark.parametrize("set_aside_malformed", [False, True])
def test_clean_corpora_are_scanned_once_and_never_copied(
    spark, tmp_path, arguments, set_aside_malformed
):
    with executed_plans(spark) as plans:
        Run(
            spark,
            str(tmp_path / "base"),
            replace(arguments, set_aside_malformed=set_aside_malformed),
        ).execute()
    train_plan, score_plan, eval_plan = [
        plan for plan in plans if "FileScan text" in plan
    ]
    assert (
        "/term_counts" in train_plan
        and "attempts/scores-" in score_plan
        and "attempts/evaluation-" in eval_plan
    )


def test_malformed_lines_fail_run_unless_quarantined(spark, tmp_path, arguments):
    write_files(tmp_path / "train", {"c.txt": "no tab\n"})
    paths = arguments.train_path, arguments.test_path
    with pytest.raises(MalformedLineError, match="c.txt.*no tab"):
        train_and_evaluate(spark, *paths, str(tmp_path / "strict"))
    assert [path.name for path in (tmp_path / "strict").iterdir()] == ["run"]

    evaluation = train_and_evaluate(
        spark, *paths, str(tmp_path / "lenient"), set_aside_malformed=True
    )
    assert evaluation.first().report == samples.REPORT
    assert_rows(
        spark.read.parquet(str(tmp_path / "lenient/model/malformed")).drop("doc_id"),
        [("c.txt", "no tab")],
    )


def test_run_does_not_overwrite_unrelated_output(spark, tmp_path, arguments):
    base = write_files(tmp_path / "base", {"output/notes.txt": "keep me"})
    with pytest.raises(FileExistsError, match="output"):
        Run(spark, base, arguments).execute()
    assert [path.name for path in Path(base).rglob("*")] == ["output", "notes.txt"]
