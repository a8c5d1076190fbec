"""Scalability tests for large and skewed data: join strategies, bounded group sizes and physical plans."""

import random
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.comparison import assert_matches_sql, assert_rows
from tests.helpers import executed_plans, physical_plan, settings
from wordodds import classify, score
from wordodds.operators.documents import occurrences, term_frequencies, tokenize
from wordodds.operators.inspection import explain_predictions
from wordodds.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    select_hot_key_rows,
    lookup_join,
    build_lookup_table,
    prune_to_keys,
    sum_token_weights,
    upsert,
)
from wordodds.operators.model import count_by_class
from wordodds.operators.ordering import (
    with_descending_running_totals,
    sharded_top_k_per_group,
)
from wordodds.operators.scoring import token_log_likelihoods
from wordodds.operators.validation import leave_one_out
from wordodds.queries import classification
from wordodds.sources import tables
from wordodds.sources.layouts import parse_corpus_lines
from wordodds.storage.local import create_local_dataframe

N_DOCS = 20000
LIMIT = 4000


@pytest.fixture
def small_limit(spark):
    with settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: str(LIMIT),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Documents with two hot tokens, each a third of all occurrences. Only one is in the lookup table."""
    return spark.range(N_DOCS).selectExpr(
        "id AS doc_id", "array('t0', 'unseen', concat('t', id)) AS tokens"
    )


@pytest.fixture(scope="module")
def weights(spark):
    weights_df = spark.range(0, N_DOCS, 2).selectExpr(
        "concat('t', id) AS token", "array(id + 1D, -1D) AS weights"
    )
    return build_lookup_table(weights_df, "token", width=2)


@pytest.fixture
def documents(spark, small_tables):
    lines = tables.read_table(spark, small_tables, "train_lines")
    return tokenize(parse_corpus_lines(lines).valid.drop("file_name"))


def test_lookup_table_records_size_statistics(weights):
    assert (weights.n_rows, weights.key_bytes) == (
        N_DOCS // 2,
        sum(len(f"t{i}") for i in range(0, N_DOCS, 2)),
    )
    assert weights.fits_broadcast()


@pytest.mark.usefixtures("small_limit")
def test_hot_keys_are_broadcast_even_if_missing_from_lookup_table(skewed, weights):
    assert not weights.fits_broadcast()
    assert_rows(
        select_hot_key_rows(weights, skewed, occurrences),
        [("t0", [1.0, -1.0]), ("unseen", None)],
    )


@pytest.mark.usefixtures("small_limit")
def test_long_hot_keys_stay_within_broadcast_limit(spark, weights):
    long_tokens = spark.range(N_DOCS).selectExpr(
        "transform(sequence(1, 20), i -> repeat('x', i * i * i)) AS tokens"
    )
    keys = [
        row.token
        for row in select_hot_key_rows(weights, long_tokens, occurrences).collect()
    ]
    assert 0 < sum(2 * len(key) + weights.value_bytes for key in keys) <= LIMIT


@pytest.mark.usefixtures("small_limit")
def test_lookup_join_on_large_table_matches_left_join(skewed, weights):
    assert_rows(
        lookup_join(skewed, weights, occurrences),
        occurrences(skewed).join(weights.rows, "token", "left"),
    )


@pytest.mark.usefixtures("small_limit")
def test_sums_token_weights_per_document_with_large_table(skewed, weights):
    expected = [
        (i, 3, [1.0, -1.0] if i % 2 else [i + 2.0, -2.0]) for i in range(N_DOCS)
    ]
    assert_rows(sum_token_weights(skewed, weights), expected)


@pytest.mark.usefixtures("small_limit")
def test_large_table_is_pruned_only_for_small_inputs(skewed, weights):
    pruned = prune_to_keys(weights, occurrences(skewed.limit(3)))
    assert pruned.fits_broadcast()
    assert_rows(pruned.rows, [("t0", [1.0, -1.0]), ("t2", [3.0, -1.0])])
    assert prune_to_keys(weights, occurrences(skewed)) is weights


@pytest.mark.usefixtures("small_limit")
@pytest.mark.parametrize(("n_new", "spares_the_rest"), [(4, True), (400, False)])
def test_small_upsert_shuffles_only_affected_rows(spark, n_new, spares_the_rest):
    def merge(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = build_lookup_table(
        spark.range(0, 2000, 2).selectExpr("id", "1L AS n"), "id", width=1
    )
    updates = spark.range(n_new).selectExpr("id", "explode(array(10L, 100L)) AS n")
    merged = upsert(table, updates, merge)
    assert ("LeftAnti" in physical_plan(merged)) == spares_the_rest
    assert_rows(merged, merge(table.rows.union(updates)))


def test_predictions_do_not_depend_on_join_strategy(spark, medium_tables):
    with settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "20000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        predictions = classification.classify_corpus(spark, medium_tables)
        assert_matches_sql(predictions, classification.PREDICTIONS_SQL, medium_tables)


def test_training_scans_tokenizes_and_shuffles_once(documents, news_model):
    plan = physical_plan(count_by_class(documents, news_model.classes))
    assert [
        plan.count(operator) for operator in ("FileScan", "array_remove(", "Exchange")
    ] == [1, 1, 1]
    assert "partial_sum" in plan and "ReadSchema: struct<line:string>" in plan


def test_small_model_shuffles_one_row_per_document(documents, news_model):
    plan = physical_plan(classify(documents, news_model))
    assert [
        plan.count(operator)
        for operator in ("array_remove(", "Exchange hashpartitioning")
    ] == [1, 1]
    assert "hashpartitioning(doc_id" in plan
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_scoring_with_large_model_uses_partial_broadcast_and_tokenizes_once(
    spark, documents, news_model
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "100"}):
        plan = physical_plan(score(documents, news_model))
    assert [
        plan.count(operator)
        for operator in ("array_remove(", "BroadcastHashJoin", "SortMergeJoin")
    ] == [1, 1, 1]


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        pytest.param(
            lambda corpus, model: token_log_likelihoods(tokenize(corpus), model),
            1,
            id="token scores",
        ),
        pytest.param(
            lambda corpus, model: explain_predictions(corpus, model, 3),
            1,
            id="explanations",
        ),
        pytest.param(
            lambda corpus, model: leave_one_out(corpus, model.classes),
            2,
            id="training and leaving one out",
        ),
    ],
)
def test_token_level_jobs_tokenize_once_per_pass_without_shuffling_bodies(
    spark, small_tables, news_model, job, passes
):
    corpus = parse_corpus_lines(
        tables.read_table(spark, small_tables, "test_lines")
    ).valid.drop("file_name")
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}), executed_plans(
        spark
    ) as plans:
        rows = job(corpus, news_model).collect()
    assert_rows(rows, job(corpus, news_model))
    text_scan_plans = [plan for plan in plans if re.search(r"FileScan.*line#", plan)]
    assert [plan.count("array_remove(") for plan in text_scan_plans] == [1] * passes
    assert "Exchange" not in text_scan_plans[-1]


def test_term_frequencies_need_no_shuffle(documents):
    plan = physical_plan(term_frequencies(documents))
    assert [plan.count(operator) for operator in ("array_remove(", "Exchange")] == [
        1,
        0,
    ]


@pytest.mark.parametrize(("rows_per_group", "is_spread"), [(N_DOCS, True), (20, False)])
def test_table_is_repartitioned_only_with_too_few_row_groups(
    spark, tmp_path, monkeypatch, rows_per_group, is_spread
):
    path = str(tmp_path / "corpus.parquet")
    pq.write_table(
        pa.table({"doc_id": range(N_DOCS)}), path, row_group_size=rows_per_group
    )
    monkeypatch.setattr(tables, "SMALLEST_SPLIT_BYTES", 100)
    with settings(spark, {"spark.sql.files.openCostInBytes": "100"}):
        corpus = spark.read.parquet(path)
        assert (
            tables.repartition_if_low_parallelism(corpus, path) is not corpus
        ) == is_spread


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 3000, numPartitions=7).selectExpr("id % 3 AS class", "id")
    top_rows = sharded_top_k_per_group(df, "class", [desc("id")], 2)
    assert "Partial" in physical_plan(top_rows).rpartition("Exchange")[2]
    assert_rows(top_rows, [(n % 3, n, 1 if n > 2996 else 2) for n in range(2994, 3000)])


@pytest.mark.parametrize("step", [0.5, 1000.0])
def test_running_totals_do_not_depend_on_bucket_width(spark, step):
    rng = random.Random(0)
    groups = {
        name: Counter(round(rng.gauss(0, 5), 1) + 0.0 for _ in range(300))
        for name in "ab"
    }
    rows = [
        (name, margin, n)
        for name, counts in groups.items()
        for margin, n in counts.items()
    ]
    totals = with_descending_running_totals(
        create_local_dataframe(spark, rows, "g string, x double, n bigint"),
        "g",
        "x",
        ["n"],
        step,
    )
    expected = []
    for name, counts in groups.items():
        margins = sorted(counts, reverse=True)
        expected += [
            (name, *pair, 300)
            for pair in zip(margins, accumulate(map(counts.get, margins)))
        ]
    assert_rows(totals.select("g", "x", "running_n", "total_n"), expected)
