"""Shared document expressions and helpers for reading, wrapping and materializing corpus rows.

Operators only read the columns they explicitly reference, so other columns may have any name.
"""

from __future__ import annotations

import pickle
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import to_select_exprs, literal
from shelfcast.sources.tables import table_path
from shelfcast.storage import filesystem
from shelfcast.storage.folders import Folder

# A word is a sequence of characters other than ASCII whitespace.
WORD = literal(r"[^\x20\x09-\x0D]+")
TEXT = "coalesce(text, '')"
TEXT_BYTES = f"CAST({TEXT} AS BINARY)"
DOC_ID = "CAST(doc_id AS BIGINT) AS doc_id"
# Parquet files up to this size usually have a single row group, which only one task can read.
_SMALL_FILE_BYTES = 128 << 20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning for parallelism if it is a single small file."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size_bytes = filesystem.file_size(spark, table_path(data_dir, "documents"))
    if size_bytes is None or size_bytes > _SMALL_FILE_BYTES:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def wrap_rows(df: DataFrame, temp_columns: Mapping[str, str]) -> DataFrame:
    """Nest each row in a `_row` struct and add temporary columns without name collisions."""
    return df.selectExpr("struct(*) AS _row", *to_select_exprs(temp_columns))


def unwrap_rows(wrapped_df: DataFrame) -> DataFrame:
    """Restore the original columns from the `_row` struct created by `wrap_rows`."""
    return wrapped_df.select("_row.*")


def materialize_parquet(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage via Parquet in the shared directory, using less space than a checkpoint."""
    return Folder.for_job(df.sparkSession, None, label).write(df)


def limit_text_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless already configured.

    Each batch has several copies in off-heap memory, and that memory is rarely released.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its code. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`, evaluating `value` once even if a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


@dataclass(frozen=True)
class _PickledByValue:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
