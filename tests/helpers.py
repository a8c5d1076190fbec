"""Helpers for building small test inputs and inspecting outputs and query plans."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wordodds import Model, tokenize
from wordodds.operators.lookup import BROADCAST_LIMIT_SETTING
from wordodds.storage.local import create_local_dataframe

# Force every lookup to use the strategy for tables that are too large to broadcast.
NO_FULL_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "doc_id bigint, labels string, body string"
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return tokenize(create_corpus_df(spark, rows))


def corpus_text(rows: Iterable[tuple]) -> str:
    return "".join(f"{labels}\t{body}\n" for _, labels, body in rows)


def write_files(directory: Path, file_contents: Mapping[str, str]) -> str:
    """Write each text to its relative path without newline translation, and return the directory."""
    for name, text in file_contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def part_files(directory: Path) -> list[Path]:
    return sorted(directory.glob("part-*"))


def written_lines(directory: Path) -> list[str]:
    return sorted(
        line for file in part_files(directory) for line in file.read_text().splitlines()
    )


def snapshot_model(model: Model) -> tuple:
    """Return the model's statistics and sorted token counts for equality checks."""
    return model.statistics, sorted(
        map(tuple, model.table.rows.select("token", "total", "counts").collect())
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plan of every query run in the block, one operator per line."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    previous_execution_id = get_last_execution_id()
    yield plans
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        plans.append(
            "\n".join(nodes.apply(index).desc() for index in range(nodes.size()))
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config values for the duration of a block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
