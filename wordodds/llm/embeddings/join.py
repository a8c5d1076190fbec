"""Similarity self-join over a DataFrame of embeddings.

1. Deduplicate identical vectors, then compute their binary codes, correction factors and LSH buckets.
2. Shuffle only the codes by bucket, and use the estimates and error bounds to prune vectors with no near neighbor.
3. Shuffle the remaining full vectors by bucket, and compute exact similarities for the candidate pairs.

Large buckets are split into blocks, and each pair of blocks forms a tile. A tile emits at most one row per vector,
never one per pair. Within a dense cluster of near-duplicates (the ``crowd`` column, see `LshSearch`), edges are counted
in linear time without pairwise comparisons. Dense clusters are detected by sampling; this is only an optimization and
never drops an edge.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from wordodds.llm.embeddings.tiles import QUANTIZED_SCHEMA, LshSearch
from wordodds.llm.support.components import connected_components
from wordodds.llm.support.joins import skew_aware_join, group_size
from wordodds.llm.support.tasks import Columns, map_groups, with_computed_columns
from wordodds.storage import scratch

BLOCK_SIZE = 1024
MISS_PROBABILITY = 1e-4
# Dense cluster detection: maximum vectors collected to the driver, and minimum sampled members per cluster.
DENSE_CLUSTER_SAMPLE_SIZE = 2048
MIN_SAMPLED_MEMBERS = 3

_DIGEST_SCHEMA = "digest struct<high: bigint, low: bigint>"


def _add_dense_cluster_centers(
    search: LshSearch, rows: DataFrame, n_rows: int, block_size: int
) -> LshSearch:
    """Return ``search`` with a center for each dense cluster that is estimated to fill at least one block."""
    sample_modulus = max(math.ceil(n_rows / DENSE_CLUSTER_SAMPLE_SIZE), 1)
    sample = (
        rows.filter(pmod(xxhash64("vec_id", "digest"), sample_modulus) == 0)
        .select("embedding")
        .limit(DENSE_CLUSTER_SAMPLE_SIZE)
    )
    return search.with_centres(
        sample.toArrow()[0].combine_chunks(),
        max(block_size / sample_modulus, MIN_SAMPLED_MEMBERS),
    )


def _find_oversized_buckets(postings: DataFrame, block_size: int) -> DataFrame:
    """Return the buckets that exceed one block.

    Each row has the bucket's largest dense cluster (``main_crowd``) and the number of blocks needed for that cluster
    and for the remaining rows.
    """
    largest_cluster = F.max(
        when(col("crowd").isNotNull(), struct("count", "crowd"))
    ).alias("main")
    buckets = postings.groupBy("bucket", "crowd").count().groupBy("bucket")
    cluster_size = coalesce("main.count", lit(0))
    return (
        buckets.agg(F.sum("count").alias("n_rows"), largest_cluster)
        .filter(col("n_rows") > block_size)
        .select(
            "bucket",
            "n_rows",
            col("main.crowd").alias("main_crowd"),
            ceil(cluster_size / block_size).alias("crowd_blocks"),
            ceil((col("n_rows") - cluster_size) / block_size).alias("rest_blocks"),
        )
    )


def _compare_in_tiles(
    quantized: DataFrame,
    payload_cols: list[str],
    compare: Callable[[pa.Table], Columns],
    schema: str,
    block_size: int,
) -> DataFrame:
    payload_cols = ["digest", "code", "factors", "crowd", *payload_cols]
    postings = quantized.select("*", posexplode("buckets").alias("table", "cell"))
    postings = postings.select(
        struct("dimensions", "table", "cell").alias("bucket"), *payload_cols
    )
    # Blocks of the largest dense cluster get negative ids and are paired only with blocks of the remaining rows.
    own_block_expr = "if(crowd = main_crowd, -1 - pmod(digest.low, crowd_blocks), pmod(digest.low, rest_blocks))"
    other_blocks_expr = "sequence(if(own < 0, 0, -crowd_blocks), rest_blocks - 1)"
    tile_rows = (
        skew_aware_join(
            postings, _find_oversized_buckets(postings, block_size), "bucket", "digest"
        )
        .fillna({"crowd_blocks": 0, "rest_blocks": 1})
        .filter("rest_blocks > 0")
        .withColumn("own", expr(own_block_expr))
        .withColumn("other", explode(expr(other_blocks_expr)))
        .select(
            "bucket.*",
            least("own", "other").alias("first_block"),
            greatest("own", "other").alias("second_block"),
            when(
                col("own") != col("other"), (col("own") < col("other")).cast("int")
            ).alias("side"),
            *payload_cols,
        )
    )
    return map_groups(
        tile_rows,
        ["dimensions", "table", "cell", "first_block", "second_block"],
        compare,
        schema,
    )


def _find_tile_edges(
    quantized: DataFrame, search: LshSearch, block_size: int
) -> DataFrame:
    candidates = _compare_in_tiles(
        quantized, [], search.screen, _DIGEST_SCHEMA, block_size
    ).distinct()
    candidates = scratch.materialize(quantized.join(candidates, "digest", "left_semi"))
    payload_cols = ["node", "copies", "buckets", "embedding"]
    schema = f"{_DIGEST_SCHEMA}, n_links bigint, node bigint, other bigint"
    return scratch.materialize(
        _compare_in_tiles(candidates, payload_cols, search.confirm, schema, block_size)
    )


def _compute_components(quantized: DataFrame, tile_edges: DataFrame) -> DataFrame:
    """Return the per-row degree (``n_links``) and ``component`` of each distinct vector with duplicates or edges."""
    members = quantized.filter("crowd IS NOT NULL").select(
        "digest", "node", "copies", "crowd"
    )
    clusters = members.groupBy("crowd").agg(
        group_size(), F.sum("copies").alias("size"), F.min("node").alias("other")
    )
    cluster_edges = skew_aware_join(members, clusters, "crowd", "digest").selectExpr(
        "digest", "size - copies n_links", "node", "other"
    )
    edges = tile_edges.unionByName(cluster_edges)
    degrees = edges.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    groups = (
        quantized.join(degrees, "digest", "left")
        .fillna(0, "n_links")
        .filter("copies > 1 OR n_links > 0")
    )
    return groups.join(connected_components(edges), "node", "left").select(
        "digest",
        col("copies").alias("n_rows"),
        (col("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("component", "node").alias("component"),
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_probability: float = MISS_PROBABILITY,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Link rows ``(vec_id, embedding)`` whose double-precision cosine similarity is at least ``threshold``.

    The result has one row per input row: ``vec_id``, its number of direct links (``n_links``), the smallest id in its
    connected component (``component_id``), and ``kept``, which is true for the row with that id. Pairs below the
    threshold are never linked. A pair exactly at the threshold has a false negative rate of about
    ``miss_probability``, regardless of table size; the rate is far lower for more similar pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. A row with a null id has no links and a null ``component_id``, and is kept. Duplicate
    rows are linked to each other, and linked rows that share an id share a component. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError("threshold must be in (0, 1], and miss_probability in (0, 1)")
    is_float32 = dict(vectors.select("embedding").dtypes) == {
        "embedding": "array<float>"
    }
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # xxhash64 skips null elements, so include the size to distinguish a vector with nulls from a shorter one.
    digest = struct(
        *(
            xxhash64(lit(half), size(embedding), embedding).alias(half)
            for half in ("high", "low")
        )
    )
    rows = vectors.select(
        col("vec_id").cast("bigint"),
        embedding,
        when(col("vec_id").isNotNull(), digest).alias("digest"),
    ).toDF("vec_id", "embedding", "digest")
    n_rows = rows.count()
    search = LshSearch.sized_for(
        n_rows, threshold, max(block_size // 2, 1), miss_probability, seed
    )
    search = _add_dense_cluster_centers(search, rows, n_rows, block_size)

    output_path = scratch.new_scratch_path(vectors.sparkSession, "classes")
    with scratch.scope(vectors.sparkSession):
        deduplicated = (
            rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("node"),
                count("*").alias("copies"),
                first("embedding").alias("embedding"),
            )
        )
        quantized = with_computed_columns(
            deduplicated, col("embedding"), search.encode, QUANTIZED_SCHEMA
        ).filter("code IS NOT NULL")
        quantized = scratch.materialize(
            quantized.withColumn("dimensions", size("embedding"))
        )
        components = _compute_components(
            quantized, _find_tile_edges(quantized, search, block_size)
        )
        component_id = coalesce("component", "vec_id")
        assignments = skew_aware_join(
            rows.drop("embedding"), components, "digest", "vec_id"
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
        return scratch.write_table(assignments, output_path)
