"""Tests for joins, connected components and task helpers."""

import random

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, xxhash64

from tests.comparison import assert_rows
from tests.helpers import NO_FULL_BROADCAST_CONF, physical_plan, settings
from tests.llm.inputs import NO_COALESCE_CONF, reference_connected_components
from wordodds.llm.support.arrays import batch_ranges, lengths_to_offsets
from wordodds.llm.support.components import connected_components, local_components
from wordodds.llm.support.joins import skew_aware_join, group_size, store
from wordodds.llm.support.sieve import with_bloom_filter_match
from wordodds.llm.support.tasks import text_or_empty, with_computed_columns
from wordodds.operators.lookup import BROADCAST_LIMIT_SETTING
from wordodds.storage.local import create_local_dataframe


def test_batch_ranges_respects_limits_and_isolates_oversized_items():
    offsets = lengths_to_offsets([2, 2, 9, 0, 0, 0, 0, 1])
    assert list(batch_ranges(offsets, 4, max_items=3)) == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_components_returns_smallest_reachable_node(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(local_components(30, left, right))
    ) == reference_connected_components(range(30), edges)


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_dataframe(spark, edges, "node bigint, other bigint")
    )
    assert_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(9000).withColumn("key", expr("if(id % 3 = 0, -1, id div 2)"))
    groups = (
        df.groupBy("key")
        .agg(group_size(), F.max("id").alias("last"))
        .filter("n_rows > 1")
    )
    with settings(
        spark,
        NO_FULL_BROADCAST_CONF
        | NO_COALESCE_CONF
        | {"spark.sql.shuffle.partitions": "10"},
    ):
        joined = (
            skew_aware_join(df, groups, "key", "id")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_rows(
        [row[:-1] for row in joined],
        df.join(groups, "key", "left").select("id", "key", "n_rows", "last"),
    )
    assert np.bincount([row.task for row in joined]).max() < 1100


def test_broadcasts_only_tables_within_size_limit(spark):
    table = store(spark.range(10).withColumn("text", lit("x" * 1000)))
    assert table.count == 10 and table.size_in_bytes > 10_000 and table.is_small
    with settings(spark, NO_FULL_BROADCAST_CONF):
        assert "Broadcast" not in physical_plan(
            spark.range(10).join(table.join_side, "id")
        )


@pytest.mark.parametrize(
    ("limit", "most_strangers"), [(1 << 20, 10), (24_000, 1500), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, limit, most_strangers
):
    df = spark.range(105_000).withColumn("key", xxhash64("id"))
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        matched = with_bloom_filter_match(
            df, store(df.filter("id < 5000")), "key", "passes"
        ).filter("passes")
        true_positives, false_positives = matched.selectExpr(
            "count_if(id < 5000)", "count_if(id >= 5000)"
        ).first()
    assert true_positives == 5000 and false_positives <= most_strangers


def test_computed_columns_overwrite_existing_columns_and_are_evaluated_once(spark):
    df = create_local_dataframe(
        spark, [("abc", "old", 1), (None, "old", 2)], "text string, N string, `a.b` int"
    )
    actual = with_computed_columns(
        df, text_or_empty("text"), lambda texts: [pc.utf8_length(texts)], "n bigint"
    )
    assert actual.columns == ["text", "a.b", "n"]
    assert_rows(actual, [("abc", 1, 3), (None, 2, 0)])
    assert physical_plan(actual.filter("n > 0")).count("ArrowEvalPython") == 1
