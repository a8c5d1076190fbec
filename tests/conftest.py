"""Shared fixtures: a local SparkSession, the generated tables, and small edge-case tables."""

import os
import random
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows, samples
from tests.helpers import NO_FULL_BROADCAST_CONF, create_corpus_df, settings
from wordodds import tokenize, train
from wordodds.operators.lookup import BROADCAST_LIMIT_SETTING

# Cap injected failures so that every job eventually succeeds.
FAILURES_PER_JOB = 2


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The suite runs hundreds of tiny jobs, too short to benefit from the optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        # Some tests inject shuffle output loss, causing more stage retries than Spark allows by default.
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A large UTC offset and a DST transition in the feed's month expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return odd_rows.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def without_whole_broadcasts(spark):
    with settings(spark, NO_FULL_BROADCAST_CONF):
        yield


@pytest.fixture(scope="session")
def news_model(spark):
    return train(tokenize(create_corpus_df(spark, samples.TRAINING)))


@pytest.fixture
def losses(spark) -> Iterator[list[int]]:
    """Simulate the loss of all shuffle output while jobs are running, and yield the list of affected job ids."""
    tracker = spark.sparkContext.statusTracker()
    context = spark._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    affected_job_ids = []
    stop_event = threading.Event()
    rng = random.Random(0)

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(rng.uniform(0.02, 0.2)):
            active_job_ids = tracker.getActiveJobsIds()
            if active_job_ids and all(
                affected_job_ids.count(job_id) < FAILURES_PER_JOB
                for job_id in active_job_ids
            ):
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")
                affected_job_ids.extend(active_job_ids)

    fault_injector = threading.Thread(target=inject_shuffle_loss)
    fault_injector.start()
    with settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "20000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield affected_job_ids
    stop_event.set()
    fault_injector.join()
