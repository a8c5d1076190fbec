"""Small test inputs and reference implementations of logic shared by several operators."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from wordodds.sources.tables import table_path

# Disable AQE partition coalescing so that small shuffles still have multiple partitions.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Synthetic texts that exercise tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "a",
    "Don't you'll I'M it's 'tis 'll",
    "two  spaces   and a tail  ",
    " lead\n\n line \n break \t tab",
    "ΟΔΟΣ ΣΟΦΟΣ İstanbul ǅ ẞ ﬁ",
    "cafe\u0301 é \u0301 à è ß \u00a0 x\u00a0 y\u2003 z\u3000 w\u0085 v\u1680 u\x1c t\u200b s",
    "<|endoftext|> a  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> <|endof",
    "数字 123456 ½ ٣٤ 👩‍👩‍👧 🇩🇪 \x00\x7f \ufeff\ufffd",
    "a" * 5000 + " " + "ab" * 3000 + " " + "!" * 777,
    "the same words again and again " * 80_000,
]


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(data_dir, table), columns=list(columns)
        ).to_pylist()
    ]


def generate_random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
