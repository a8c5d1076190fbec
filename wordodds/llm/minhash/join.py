"""Group near-duplicate documents with an inverted-index similarity join.

1. Compute a signature per document, and reduce documents with identical shingle sets to one representative.
2. Index the representatives by *key* (a signature coordinate and its value), and compute the posting list lengths.
3. Apply prefix filtering: a pair with enough matching coordinates must share one of the shortest lists of both
   documents, their *prefix*. Skipping the longest lists, which come from boilerplate, leaves most documents with no
   candidates.
4. Assign each remaining document to a *leader*, the most central document on its prefix lists. Split the resulting
   *clusters* into blocks of bounded size, then count collisions and verify edges within each block. This connects a
   group of near duplicates of any size at linear cost.
5. A list is *unresolved* if its members span both multiple components and multiple blocks. Pool the clusters on these
   lists into full blocks, and compare the blocks pairwise unless they belong to the same component. No candidate pair
   is missed, and none is materialized as a row.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from wordodds.llm.minhash.collisions import link_tile
from wordodds.llm.minhash.signatures import Similarity
from wordodds.llm.support.arrays import matrix_to_list_array
from wordodds.llm.support.components import connected_components
from wordodds.llm.support.joins import (
    MaterializedTable,
    skew_aware_join,
    group_size,
    store,
)
from wordodds.llm.support.tasks import (
    Columns,
    map_groups,
    text_or_empty,
    with_computed_columns,
)
from wordodds.storage import scratch

# Maximum expected weight of a block. A document's weight is its shingle count plus a fixed signature overhead.
BLOCK_WEIGHT = 400_000
SIGNATURE_WEIGHT = 400
# Approximate maximum number of blocks in a pool of small clusters that share unresolved posting lists.
POOL_BLOCKS = 8


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_batch_signatures(text_batch: pa.Array) -> Columns:
        sets = similarity.shingle_sets(text_batch)
        return (
            sets.sizes,
            sets.digests(),
            matrix_to_list_array(similarity.signatures(sets)),
        )

    signatures = with_computed_columns(
        texts,
        col("text"),
        compute_batch_signatures,
        "n_shingles bigint, digest binary, signature array<bigint>",
    )
    return scratch.materialize(signatures.drop("text"))


def _find_exact_duplicate_edges(signatures: DataFrame) -> MaterializedTable:
    """Return edges ``(node, other, digest)`` from each duplicate to the smallest id with the same shingle set."""
    digests = signatures.select("doc_id", "digest")
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(group_size(), F.min("doc_id").alias("other"))
        .filter("n_rows > 1")
    )
    duplicates = skew_aware_join(digests, duplicate_digests, "digest", "doc_id").filter(
        "doc_id != other"
    )
    return store(duplicates.select(col("doc_id").alias("node"), "other", "digest"))


def _build_prefix_postings(representatives: DataFrame, min_matches: int) -> DataFrame:
    """Return ``(key, doc_id, centrality)`` for each prefix key that a document shares with another document."""
    postings = representatives.select("doc_id", explode("signature").alias("key"))
    key_counts = postings.groupBy("key").agg(group_size()).filter("n_rows > 1")
    shared_postings = skew_aware_join(postings, key_counts, "key", "doc_id").filter(
        "n_rows IS NOT NULL"
    )
    rank_window = Window.partitionBy("doc_id").orderBy(desc("n_rows"), "key")
    doc_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared_postings.withColumns(
        {
            "place": row_number().over(rank_window),
            "centrality": F.sum("n_rows").over(doc_window),
        }
    )
    return scratch.materialize(
        ranked.filter(col("place") >= min_matches).select("key", "doc_id", "centrality")
    )


def _assign_leaders(postings: DataFrame) -> MaterializedTable:
    """Return ``(doc_id, leader)`` for each document that shares a prefix posting list with another document."""
    most_central = F.max(struct("centrality", "doc_id")).alias("best")
    key_stats = (
        postings.groupBy("key").agg(group_size(), most_central).filter("n_rows > 1")
    )
    shared_postings = skew_aware_join(postings, key_stats, "key", "doc_id").filter(
        "n_rows IS NOT NULL"
    )
    return store(
        shared_postings.groupBy("doc_id").agg(F.max("best")["doc_id"].alias("leader"))
    )


def _assign_blocks(
    members: DataFrame, cluster_col: str, block_weight: int, unit: str = "doc_id"
) -> DataFrame:
    """Add ``n_blocks``, the number of blocks the row's cluster needs, and ``block``, assigned by hashing ``unit``."""
    n_blocks = least(ceil(F.sum("weight") / block_weight), count(lit(1))).alias(
        "n_blocks"
    )
    large_clusters = (
        members.groupBy(cluster_col).agg(group_size(), n_blocks).filter("n_blocks > 1")
    )
    with_block_counts = (
        skew_aware_join(members, large_clusters, cluster_col, "doc_id")
        .drop("n_rows")
        .fillna(1, "n_blocks")
    )
    return scratch.materialize(
        with_block_counts.withColumn("block", pmod(xxhash64(unit), "n_blocks"))
    )


def _explode_block_ids(n_blocks_col: str) -> Column:
    return explode(sequence(lit(0), col(n_blocks_col) - 1))


def _assign_cluster_tiles(members: DataFrame) -> DataFrame:
    """Create one tile per cluster block, containing the block's members and the cluster's leader."""
    leaders = members.select(col("leader").alias("doc_id"), "leader", "block")
    assignments = members.select("doc_id", "leader", "block").union(leaders).distinct()
    return assignments.select(
        "doc_id",
        xxhash64("leader", "block").alias("tile"),
        lit(None).cast("int").alias("side"),
        col("doc_id").alias("component"),
    )


def _find_unresolved_postings(
    postings: DataFrame, members: DataFrame
) -> MaterializedTable:
    """Return ``(key, doc_id, first_leader)`` for posting lists that may still contain an edge between components."""
    tiled_postings = postings.join(members, "doc_id").withColumn(
        "tile", xxhash64("leader", "block")
    )
    is_unresolved = (F.min("component") != F.max("component")) & (
        F.min("tile") != F.max("tile")
    )
    key_stats = tiled_postings.groupBy("key").agg(
        group_size(),
        is_unresolved.alias("is_open"),
        F.min("leader").alias("first_leader"),
    )
    flagged_postings = skew_aware_join(
        postings, key_stats.filter("is_open"), "key", "doc_id"
    )
    return store(
        flagged_postings.filter("is_open").select("key", "doc_id", "first_leader")
    )


def _reassign_clusters(
    postings: DataFrame, members: DataFrame, block_weight: int
) -> DataFrame:
    """Assign each document on an unresolved posting list to a new cluster, stored in the ``family`` column.

    A component that fills a block becomes its own cluster, whose members need no further comparison with each other.
    The rest are pooled with the clusters connected to them by unresolved lists, so that a long list spans few blocks.
    """
    leader_edges = (
        postings.join(members, "doc_id")
        .selectExpr("leader AS node", "first_leader AS other")
        .distinct()
    )
    neighbourhoods = connected_components(leader_edges).toDF("leader", "neighbourhood")
    component_stats = members.groupBy("component").agg(
        group_size(), (F.sum("weight") >= block_weight).alias("is_connected")
    )
    unresolved = members.join(postings.select("doc_id").distinct(), "doc_id").join(
        neighbourhoods, "leader", "left"
    )
    unresolved = skew_aware_join(
        unresolved, component_stats.filter("is_connected"), "component", "doc_id"
    )
    group_expr = """struct(nvl(is_connected, false) AS is_connected,
        if(is_connected, component, nvl(neighbourhood, leader)) AS id) AS group"""
    grouped = scratch.materialize(
        unresolved.selectExpr("doc_id", "weight", "component", "leader", group_expr)
    )
    pooled = _assign_blocks(grouped, "group", POOL_BLOCKS * block_weight, unit="leader")
    cluster_expr = "struct(group.is_connected, group.id, if(group.is_connected, 0, block) AS pool) AS family"
    return pooled.selectExpr("doc_id", "weight", "component", cluster_expr)


def _assign_remaining_tiles(
    postings: DataFrame, members: DataFrame, block_weight: int
) -> DataFrame:
    """Create one tile per pair of blocks that share an unresolved list, containing only the documents on such lists."""
    members = _assign_blocks(
        _reassign_clusters(postings, members, block_weight), "family", block_weight
    )
    block_postings = postings.select("key", "doc_id").join(members, "doc_id")
    clusters_by_key = block_postings.select(
        "key", col("family").alias("other"), col("n_blocks").alias("other_blocks")
    ).distinct()
    comparisons = block_postings.join(
        scratch.materialize(clusters_by_key), "key"
    ).filter("family != other OR NOT family.is_connected")
    comparisons = (
        comparisons.drop("key")
        .distinct()
        .withColumn("other_block", _explode_block_ids("other_blocks"))
    )
    block_hash = xxhash64("family", "block")
    other_hash = xxhash64("other", "other_block")
    return comparisons.select(
        "doc_id",
        xxhash64(least(block_hash, other_hash), greatest(block_hash, other_hash)).alias(
            "tile"
        ),
        when(block_hash != other_hash, (block_hash < other_hash).cast("int")).alias(
            "side"
        ),
        "component",
    )


def _verify_candidate_edges(
    tile_assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    tiles = tile_assignments.join(texts, "doc_id").select(
        "tile", "side", "component", "text"
    )
    return map_groups(
        tiles,
        ["tile"],
        partial(link_tile, similarity=similarity),
        "node bigint, other bigint",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _find_near_duplicate_edges(
    texts: DataFrame,
    representatives: DataFrame,
    similarity: Similarity,
    block_weight: int,
) -> DataFrame:
    """Return edges ``(node, other)`` that give the same connected components as all similar representative pairs."""
    postings = _build_prefix_postings(representatives, similarity.min_matches)
    leaders = _assign_leaders(postings)
    texts = scratch.materialize(
        texts.join(leaders.join_side, "doc_id", "left_semi").distinct()
    )
    weights = representatives.groupBy("doc_id").agg(
        (F.max("n_shingles") + SIGNATURE_WEIGHT).alias("weight")
    )
    members = _assign_blocks(
        scratch.materialize(weights.join(leaders.join_side, "doc_id")),
        "leader",
        block_weight,
    )

    components = connected_components(
        _verify_candidate_edges(_assign_cluster_tiles(members), texts, similarity)
    )
    edges = components.withColumnRenamed("component", "other")
    members = scratch.materialize(_with_component(members, components))
    unresolved = _find_unresolved_postings(postings, members)
    if not unresolved.count:
        return edges
    return edges.union(
        _verify_candidate_edges(
            _assign_remaining_tiles(unresolved.rows, members, block_weight),
            texts,
            similarity,
        )
    )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Group documents ``(doc_id, text)`` into the connected components of the near-duplicate graph.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the shingle set size), ``component_id`` (the smallest id
    in the group), and ``kept`` (true for the document with that id). ``block_weight`` limits memory use per task and
    does not affect the result.

    Texts that are null or have no words are never matched. Rows with a null id are never matched either; they are kept
    with a null ``component_id``. Rows that share an id are treated as one document with the edges of all their texts.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    output_path = scratch.new_scratch_path(spark, "classes")
    with scratch.scope(spark):
        signatures = _compute_signatures(texts, similarity)
        valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_edges = _find_exact_duplicate_edges(valid_signatures)
        exact_duplicates = exact_edges.join_side.withColumnRenamed("node", "doc_id")
        representatives = valid_signatures.join(
            exact_duplicates, ["doc_id", "digest"], "left_anti"
        )
        edges = _find_near_duplicate_edges(
            texts, representatives, similarity, block_weight
        ).union(exact_edges.rows.select("node", "other"))
        classes = _with_component(
            signatures.select("doc_id", "n_shingles"), connected_components(edges)
        )
        is_kept = col("doc_id").eqNullSafe(col("component")).alias("kept")
        return scratch.write_table(
            classes.select(
                "doc_id", "n_shingles", col("component").alias("component_id"), is_kept
            ),
            output_path,
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each `near_duplicate_classes` group.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    classes = near_duplicate_classes(docs, similarity).filter("doc_id IS NOT NULL")
    affected_ids = (
        classes.groupBy("doc_id", "kept")
        .agg(group_size())
        .filter("NOT kept OR n_rows > 1")
    )
    affected_ids = store(affected_ids.select("doc_id", "kept"))
    duplicate_ids = store(affected_ids.rows.filter("kept"))
    unaffected_docs = docs.join(
        affected_ids.join_side,
        docs["doc_id"] == affected_ids.rows["doc_id"],
        "left_anti",
    )
    if not duplicate_ids.count:
        return unaffected_docs
    tied_docs = docs.select("doc_id", "text", struct("*").alias("doc")).join(
        duplicate_ids.join_side, "doc_id", "left_semi"
    )
    deduplicated = tied_docs.groupBy("doc_id").agg(
        min_by("doc", struct("text", col("doc").cast("string"))).alias("doc")
    )
    return unaffected_docs.union(deduplicated.select("doc.*"))
