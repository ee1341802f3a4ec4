"""Spark session setup, tuning settings and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast threshold for lookup tables; larger ones use a salted shuffle join.
BROADCAST_BYTES = Setting("spark.shelfcast.broadcastBytes", 32 * 1024 * 1024)
# Maximum number of values per group to sort in a single task.
SORT_ROWS = Setting("spark.shelfcast.sortRows", 50_000)
# Maximum number of independent Spark jobs, such as model fits, to run concurrently.
CONCURRENT_JOBS = Setting("spark.shelfcast.concurrentJobs", 10)
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
# Unless this is false, Spark shuffles both sides of a join on the full set of join keys.
REQUIRE_ALL_CLUSTER_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"

# Optional settings, tuned for jobs that run many small queries and checkpoints.
RECOMMENDED_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    REQUIRE_ALL_CLUSTER_KEYS: "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shelfcast") -> SparkSession:
    """Return a session for the CLI; master and resource settings come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_CONFIG)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession,
    tasks: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run callables that submit Spark jobs in a thread pool and return results in input order.

    The jobs inherit the caller's job group and tags, so cancellation propagates to them.
    After a failure, tasks that have not started are cancelled.
    """
    limit = CONCURRENT_JOBS.of(spark)
    pool = ThreadPoolExecutor(min(limit, max_workers or limit))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
