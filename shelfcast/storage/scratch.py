"""Store intermediate results in the shared directory configured by `spark.checkpoint.dir`.

No result depends solely on executor-local storage, so losing an executor only causes task retries.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfcast.functions.sql import to_select_exprs

_ROOT_LOCK = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    with _ROOT_LOCK:
        active_dir = sc.getCheckpointDir()
        root = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="shelfcast-")
        if not active_dir:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/shelfcast-{label}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving partitions and their order."""
    get_checkpoint_root(table.sparkSession)
    return table.checkpoint()


def checkpoint_with_metrics(
    table: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        table.observe(observation, *map(expr, to_select_exprs(metrics)))
    )
    return checkpointed_df, observation.get


def checkpoint_with_count(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its row count."""
    checkpointed_df, metrics = checkpoint_with_metrics(table, {"n_rows": "count(*)"})
    return checkpointed_df, metrics["n_rows"]


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block, keeping its lineage to recompute lost partitions."""
    try:
        yield table.persist()
    finally:
        table.unpersist()
