"""Streaming table reads and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import to_select_exprs
from shelfcast.operators.frames import aggregate, create_small_df
from shelfcast.schema import to_ddl
from shelfcast.sources.tables import conform_to_schema, null_non_finite, table_path
from shelfcast.storage.folders import Folder

# Batch ID for the initial load, written before the stream starts.
INITIAL_BATCH = -1
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream. This is the streaming equivalent of `read_table`."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    path_glob = f"{path[:-1]}[{path[-1]}]"
    return null_non_finite(conform_to_schema(reader.parquet(path_glob), name))


def process_available(
    stream: DataFrame,
    out: Folder,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Run `handler` on all available micro-batches, resuming from the checkpoint in `out`.

    After a restart, the last batch may be replayed with the same batch ID. State is kept in RocksDB
    (on executor disk rather than on the heap) unless the session configures another state store.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", (out / "checkpoint").path)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    with _session_defaults(out.spark, _STATE_STORE_CONFIG):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table stored as one directory per micro-batch.

    If `keys` is set, each batch is an upsert: only changed rows are written, and reads return the
    latest row per key. A full snapshot is written every `snapshot_every` batches to bound the
    merge-on-read cost.
    """

    folder: Folder
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    snapshot_every: int = 32

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch idempotently: replaying a batch ID overwrites its previous output."""
        casts = {
            name: f"CAST({name} AS {dtype})" for name, dtype in self.columns.items()
        }
        changes_df = df.selectExpr(*to_select_exprs(casts), f"{batch_id}L AS _batch")
        if self._is_snapshot(batch_id) and batch_id != INITIAL_BATCH:
            changes_df = self._latest(changes_df.union(self._stored(before=batch_id)))
        (self.folder / f"batch_{batch_id}").publish(changes_df.write.format("parquet"))

    def has(self, batch_id: int) -> bool:
        return (self.folder / f"batch_{batch_id}").is_written()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to the batch ID given in `before`."""
        stored_df = self._stored(before)
        return (self._latest(stored_df) if self.keys else stored_df).drop("_batch")

    def _is_snapshot(self, batch_id: int) -> bool:
        return bool(self.keys) and (batch_id - INITIAL_BATCH) % self.snapshot_every == 0

    def _stored(self, before: int | None) -> DataFrame:
        paths = {}
        for version_path in (self.folder / "batch_*").finished_versions():
            batch_id = int(version_path.split("/")[-2].removeprefix("batch_"))
            if before is None or batch_id < before:
                paths[batch_id] = version_path
        snapshot_id = max(filter(self._is_snapshot, paths), default=INITIAL_BATCH)
        paths_to_read = [
            path for batch_id, path in paths.items() if batch_id >= snapshot_id
        ]
        columns = {**self.columns, "_batch": "bigint"}
        if not paths_to_read:
            return create_small_df(self.folder.spark, [], columns)
        return self.folder.spark.read.schema(to_ddl(columns)).parquet(*paths_to_read)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_row_expr = f"max_by(struct({', '.join(versions_df.columns)}), _batch)"
        return aggregate(versions_df, self.keys, {"_row": latest_row_expr}).select(
            "_row.*"
        )


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
