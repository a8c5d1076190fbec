"""A Bloom filter built from native Spark functions, used to drop unmatched rows before a shuffle."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from wordodds.llm.support.joins import MaterializedTable, estimate_row_bytes
from wordodds.operators.lookup import broadcast_limit

# The false positive rate is about 1 in 100,000, rising to 1% if the broadcast limit allows only 10 bits per key.
BITS_PER_KEY = 32
# Number of 64-bit lanes per block. The filter is a table of blocks, and a key sets one bit in every lane of one block.
LANES = 8


def _lane_bit(key_col: str, lane: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright({key_col}, {6 * lane}) & 63))")


def with_bloom_filter_match(
    df: DataFrame, keys: MaterializedTable, key_col: str, output_col: str
) -> DataFrame:
    """Add boolean ``output_col``: true if the 64-bit hash ``key_col`` is in ``keys``, with rare false positives.

    The filter never exceeds the broadcast limit. Exceeding its capacity only raises the false positive rate.
    """
    max_blocks = broadcast_limit(df.sparkSession) // estimate_row_bytes(LANES + 1)
    n_blocks = max(
        min(math.ceil(keys.count * BITS_PER_KEY / (64 * LANES)), max_blocks), 1
    )
    block_id = pmod(xxhash64(key_col), lit(n_blocks))
    bits = {f"_lane{lane}": _lane_bit(key_col, lane) for lane in range(LANES)}
    blocks = keys.rows.groupBy(block_id.alias("_block")).agg(
        *(bit_or(bit).alias(lane) for lane, bit in bits.items())
    )
    all_bits_set = reduce(
        and_, (col(lane).bitwiseAND(bit) != 0 for lane, bit in bits.items())
    )
    joined = df.join(broadcast(blocks), block_id == col("_block"), "left")
    return joined.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
    )
