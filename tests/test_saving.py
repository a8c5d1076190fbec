"""Tests for model and score round trips and for jobs that read saved text files. The malformed lines are synthetic."""

import math

import pytest
from pyspark.errors import AnalysisException

from tests import samples
from tests.comparison import assert_rows
from tests.helpers import (
    snapshot_model,
    create_corpus_df,
    create_documents_df,
    part_files,
    write_files,
    written_lines,
)
from wordodds import (
    NEWS_CLASSES,
    MalformedLineError,
    UnusableModelError,
    classify,
    load_model,
    read_predictions,
    read_scores,
    save_model,
    write_scores,
)
from wordodds.plans import saved_runs, stages
from wordodds.queries import saved, training
from wordodds.storage.local import create_local_dataframe

SCORES = [
    ("", "", "CCAT", -1.5e7),
    ("CCAT, <id>7 ü", "a b:0", "GCAT", 0.1 + 0.2),
    ("ECAT", "007", "MCAT", -4.9e-324),
    ("ECAT", "007", "ECAT", -1.7976931348623157e308),
]


def counters_table(spark, **amounts):
    return create_local_dataframe(
        spark, amounts.items(), "counter_name string, amount bigint"
    )


def classify_test_samples(spark, model):
    return classify(create_documents_df(spark, samples.TEST), model)


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, news_model):
    save_model(news_model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert snapshot_model(loaded) == snapshot_model(news_model)
    assert (loaded.table.n_rows, loaded.table.key_bytes) == (
        news_model.table.n_rows,
        news_model.table.key_bytes,
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_model(news_model, str(tmp_path))


def test_model_cannot_be_loaded_after_failed_training(spark, tmp_path):
    with pytest.raises(UnusableModelError):
        stages.train_and_save(
            create_corpus_df(spark, [(1, "CCAT", "???")]), str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def test_training_quarantines_malformed_lines(spark, tmp_path, odd_tables):
    training.train_model(spark, odd_tables, str(tmp_path))
    rejected = spark.read.parquet(str(tmp_path / "rejected/train_lines"))
    assert_rows(
        rejected.select("doc_id", "line"),
        [(-1, None), (0, "no tab here"), (6, ""), (100, "ü")],
    )


def test_model_can_be_rebuilt_from_text_counts_and_counters(
    spark, tmp_path, news_model
):
    stages.save_term_counts(
        create_corpus_df(spark, samples.TRAINING), str(tmp_path), num_files=2
    )
    assert len(part_files(tmp_path / "counts")) == 2
    assert "CCAT profit\t2" in written_lines(tmp_path / "counts")
    counters = spark.read.parquet(str(tmp_path / "counters"))
    loaded = saved_runs.load_text_model(
        str(tmp_path / "counts"), counters, str(tmp_path / "loading")
    )
    assert loaded.statistics == news_model.statistics
    assert_rows(
        classify_test_samples(spark, loaded), classify_test_samples(spark, news_model)
    )


@pytest.mark.parametrize(
    "amounts", [{"TOTALDOCUMENTS": 3}, {"UNIQUEWORDS": 3, "GCATWORDS": -1}]
)
def test_loading_unusable_text_model_fails(spark, tmp_path, amounts):
    counts_dir = write_files(tmp_path / "counts", {"part": "CCAT profit\t2\n"})
    with pytest.raises(UnusableModelError):
        saved_runs.load_text_model(
            counts_dir, counters_table(spark, **amounts), str(tmp_path / "out")
        )


def test_classification_fails_for_merged_model_with_negative_counter(
    spark, tmp_path, odd_tables
):
    saved.merge_saved_models(spark, odd_tables, str(tmp_path))
    with pytest.raises(UnusableModelError):
        classify_test_samples(spark, load_model(spark, str(tmp_path / "model")))


def test_merged_model_can_classify(spark, tmp_path, small_tables):
    merged = saved.merge_saved_models(spark, small_tables, str(tmp_path))
    model = load_model(spark, str(tmp_path / "model"))
    assert_rows(model.term_counts(), merged.select("class", "token", "n"))
    assert classify_test_samples(spark, model).count() == len(samples.PREDICTIONS)


def test_exported_tables_reproduce_scores(spark, tmp_path, news_model):
    stages.export_likelihoods(news_model, str(tmp_path))
    log_priors = dict(spark.read.parquet(str(tmp_path / "priors")).collect())
    loglik = {
        row[:2]: row.loglik
        for row in spark.read.parquet(str(tmp_path / "likelihoods")).collect()
    }
    scores = [
        log_priors[name] + loglik[name, "US"] + loglik[name, ""]
        for name in NEWS_CLASSES
    ]
    assert scores == pytest.approx(samples.SCORES[103], abs=1e-6)


@pytest.mark.parametrize("file_format", ["text", "parquet"])
def test_scores_round_trip_losslessly(spark, tmp_path, file_format):
    path = str(tmp_path / "scores")
    scores = create_local_dataframe(
        spark, SCORES, "labels string, doc_id string, class string, score double"
    )
    write_scores(scores, path, file_format)
    assert sorted(
        read_scores(spark, path, NEWS_CLASSES, file_format).collect()
    ) == sorted(SCORES)


@pytest.mark.parametrize("num_files", [1, 3, 10])
def test_prediction_output_respects_num_files(spark, tmp_path, news_model, num_files):
    stages.save_predictions(
        create_corpus_df(spark, samples.TEST),
        news_model,
        str(tmp_path / "out"),
        num_files=num_files,
    )
    assert len(part_files(tmp_path / "out")) == num_files
    assert written_lines(tmp_path / "out")[0].startswith(
        "<labels>CCAT<id>101\tCCAT -5.13872"
    )
    predictions = read_predictions(spark, str(tmp_path / "out"), NEWS_CLASSES)
    assert_rows(
        predictions.selectExpr("bigint(doc_id)", "prediction"),
        samples.PREDICTIONS.items(),
    )


def test_score_table_output_respects_num_files(spark, tmp_path, news_model):
    corpus = create_corpus_df(spark, samples.TEST[:1])
    token_scores = stages.save_token_scores(
        corpus, news_model, str(tmp_path / "tokens"), num_files=16
    )
    class_scores = stages.save_class_scores(
        corpus, news_model, str(tmp_path / "scores"), "parquet", num_files=16
    )
    assert [len(part_files(tmp_path / name)) for name in ("tokens", "scores")] == [
        16,
        16,
    ]
    assert (len(token_scores.collect()), len(class_scores.collect())) == (8, 4)


@pytest.mark.parametrize(
    "key", [("CCAT\tGCAT", "1"), ("CCAT", "1\n"), ("CCAT", "1<id>2")]
)
def test_write_scores_rejects_keys_that_cannot_round_trip(spark, tmp_path, key):
    scores = create_local_dataframe(
        spark,
        [(*key, "CCAT", -1.0)],
        "labels string, doc_id string, class string, score double",
    )
    with pytest.raises(Exception, match="cannot hold the key"):
        write_scores(scores, str(tmp_path / "scores"))


def test_malformed_score_line_raises_by_default(spark, tmp_path):
    with pytest.raises(MalformedLineError, match="NaN"):
        read_scores(
            spark,
            write_files(tmp_path, {"part": "<labels><id>1\tCCAT NaN\n"}),
            NEWS_CLASSES,
        )


def test_load_counts_sums_duplicate_keys_and_quarantines_malformed_lines(
    spark, tmp_path
):
    file_contents = {
        "model_name=007/part-0": "CCAT null\t3000000000\n CCAT  null 1 \nCCAT zero\t0\n",
        "model_name=north/part-3": "GCAT vote\t1.5\nGCAT 007\t2",
    }
    counts = saved_runs.load_counts(
        spark, write_files(tmp_path / "in", file_contents), str(tmp_path / "out")
    )
    assert_rows(
        counts, [("007", "CCAT", "null", 3000000001), ("north", "GCAT", "007", 2)]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/rejected")),
        [("north", "part-3", "GCAT vote\t1.5")],
    )


def test_load_scores_infers_single_run_name_from_directory(spark, tmp_path):
    run_dir = write_files(
        tmp_path / "nightly",
        {"part-0": "<labels>a<id>b<id>1\tCCAT -1.5E7\n" * 2 + "cut\n"},
    )
    scores = saved_runs.load_scores(spark, run_dir, str(tmp_path / "out"))
    assert_rows(scores, [("nightly", "part-0", "a<id>b", "1", "CCAT", -1.5e7)] * 2)
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/rejected")),
        [("nightly", "part-0", "cut")],
    )


def test_aggregate_token_scores_adds_prior_once(spark, tmp_path):
    token_scores = {
        "part-0": "<labels>GCAT<id>0\tGCAT -1\n<labels>GCAT<id>0\tCCAT -4\n<labels>ECAT<id>0\tCCAT -1\n",
        "part-1": "<labels>GCAT<id>0\tGCAT -1\n<labels>GCAT<id>0\tCCAT -4\ncut\n",
    }
    counters = counters_table(spark, TOTALDOCUMENTS=3, CCAT=2)
    scores = saved_runs.aggregate_token_scores(
        write_files(tmp_path / "in", token_scores), counters, f"{tmp_path}/4"
    )
    ccat_log_prior = math.log(2.25 / 4)
    gcat_log_prior = math.log(0.25 / 4)
    first_doc_rows = [
        ("GCAT", "0", "GCAT", 2, gcat_log_prior - 2),
        ("GCAT", "0", "CCAT", 2, ccat_log_prior - 8),
    ]
    assert_rows(scores, [*first_doc_rows, ("ECAT", "0", "CCAT", 1, ccat_log_prior - 1)])


def test_each_stage_reads_text_output_of_previous_stage(spark, tmp_path, capsys):
    stages.save_term_counts(create_corpus_df(spark, samples.TRAINING), f"{tmp_path}/1")
    counters = spark.read.parquet(f"{tmp_path}/1/counters")
    model = saved_runs.load_text_model(
        f"{tmp_path}/1/counts", counters, f"{tmp_path}/2"
    )
    stages.save_token_score_lines(
        create_corpus_df(spark, samples.TEST), model, f"{tmp_path}/3"
    )
    scores = saved_runs.aggregate_token_scores(
        f"{tmp_path}/3", counters, f"{tmp_path}/4"
    )
    assert [
        row.score for row in sorted(scores.filter("doc_id = 101").collect())
    ] == pytest.approx(samples.SCORES[101])
    saved_runs.predict_from_saved_scores(
        spark, f"{tmp_path}/4/scores", f"{tmp_path}/5", num_files=3
    )
    assert len(part_files(tmp_path / "5/predictions/run_name=scores")) == 3
    saved_runs.evaluate_predictions(spark, f"{tmp_path}/5/predictions", f"{tmp_path}/6")
    assert capsys.readouterr().out.splitlines() == [
        "TOTALDOCUMENTS=7 UNIQUEWORDS=9 CCAT=3 ECAT=1 GCAT=1 MCAT=3 CCATWORDS=6 ECATWORDS=2 GCATWORDS=2 MCATWORDS=5",
        f"scores: {samples.REPORT}",
    ]


def test_aggregate_token_scores_rejects_negative_document_counters(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"part": "<labels><id>0\tGCAT -1\n"})
    with pytest.raises(UnusableModelError):
        saved_runs.aggregate_token_scores(
            input_dir, counters_table(spark, MCAT=-1), str(tmp_path / "out")
        )
