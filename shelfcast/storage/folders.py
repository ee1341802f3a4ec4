"""Versioned output folders with atomic commits that tolerate interrupted jobs."""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfcast.storage import filesystem
from shelfcast.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

_VERSION_GLOB = "v" + "[0-9]" * 6
_SUCCESS_MARKER = "_SUCCESS"
_RECORD_FILE = "record.json"


@dataclass(frozen=True)
class Folder:
    """A folder that holds one table, one small JSON record or other versioned folders.

    Each write creates a numbered version (`v000001`, `v000002`, ...), and reads use the latest
    version committed with a `_SUCCESS` marker. A rerun therefore replaces the result only once it
    has finished, partial writes are ignored, and existing files are never deleted.
    """

    spark: SparkSession
    path: str

    @classmethod
    def for_job(cls, spark: SparkSession, path: str | None, job_name: str) -> Folder:
        """Return the output folder at `path`, defaulting to a new one under the checkpoint root."""
        return cls(
            spark, path.rstrip("/") if path else new_scratch_path(spark, job_name)
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def finished_versions(self) -> list[str]:
        """Return all committed version paths, oldest first. The folder's path may be a glob."""
        markers = filesystem.matching(
            self.spark, f"{self.path}/{_VERSION_GLOB}/{_SUCCESS_MARKER}"
        )
        return [posixpath.dirname(marker) for marker in markers]

    def is_written(self) -> bool:
        return bool(self.finished_versions())

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.finished_versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return versions[-1]

    def latest(self) -> Folder:
        """Return the latest committed version as a folder, for reading `new_version` outputs."""
        return Folder(self.spark, self.current())

    @contextmanager
    def new_version(self) -> Iterator[Folder]:
        """Yield a new version folder and commit its outputs atomically if the block succeeds."""
        version = Folder(self.spark, self._next_version())
        yield version
        filesystem.create_text(self.spark, f"{version.path}/{_SUCCESS_MARKER}", "")

    def publish(self, writer: DataFrameWriter) -> str:
        """Save a new version using a configured writer and return its path."""
        path = self._next_version()
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        log.debug("wrote %s", path)
        return path

    def write(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame backed by the written files."""
        path = self.publish(df.write.format("parquet"))
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current())

    def read_or_write(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, building and writing it only if no committed version exists."""
        return self.read() if self.is_written() else self.write(build())

    def write_record(self, record: Any) -> None:
        """Write a small JSON document, such as settings, scores or coefficients."""
        with self.new_version() as version:
            path = (version / _RECORD_FILE).path
            filesystem.create_text(self.spark, path, json.dumps(record, indent=1))

    def read_record(self) -> Any:
        return json.loads(
            filesystem.read_text(self.spark, f"{self.current()}/{_RECORD_FILE}")
        )

    def read_or_write_record(self, build: Callable[[], Any]) -> Any:
        """Return the stored record, building and writing it only if no committed version exists."""
        if not self.is_written():
            self.write_record(build())
        return self.read_record()

    def report(self, name: str, results: Any) -> None:
        """Log a job's results and save them under `reports/<name>`."""
        log.info("%s: %s", name, json.dumps(results))
        (self / "reports" / name).write_record(results)

    def report_table(self, name: str, summary_df: DataFrame) -> None:
        """Collect and report a DataFrame. Its size must be bounded, such as one row per model."""
        self.report(name, [row.asDict() for row in summary_df.collect()])

    def read_report(self, name: str) -> Any:
        return (self / "reports" / name).read_record()

    def pin_settings(self, settings: dict[str, Any]) -> None:
        """Save the settings on first use and raise if a later run in this folder changes them."""
        saved_settings = (self / "settings").read_or_write_record(lambda: settings)
        if saved_settings != json.loads(json.dumps(settings)):
            raise ValueError(
                f"{self.path} holds a run with other settings: {saved_settings}"
            )

    def _next_version(self) -> str:
        all_versions = filesystem.matching(self.spark, f"{self.path}/{_VERSION_GLOB}")
        next_number = (
            int(posixpath.basename(all_versions[-1])[1:]) + 1 if all_versions else 1
        )
        return f"{self.path}/v{next_number:06d}"
