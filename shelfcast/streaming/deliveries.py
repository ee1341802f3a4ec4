"""Streaming ingestion of delivered CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import to_select_exprs
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.schema import LABELLED_LISTING_SCHEMA
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_lines import LINE_KEY, validate_lines, find_valid_headers
from shelfcast.storage.folders import Folder
from shelfcast.storage.scratch import cached
from shelfcast.streaming.batches import BatchTable, process_available, stream_table

_LINE_KEY_SCHEMA = {"file_name": "string", "line_no": "bigint"}
# Each validated line's contribution to its file's counts. A line revalidated after a late header
# (`waited`) was already counted as bad, so that count is reversed.
_LEDGER_DELTAS = {
    "n_lines": "CAST(NOT waited AS INT)",
    "n_loaded": "CAST(is_record AS INT)",
    "n_bad": "CAST(reason IS NOT NULL AS INT) - CAST(waited AS INT)",
    "n_empty": "CAST(line_text = '' AS INT)",
    "n_resent": "-CAST(NOT waited AS INT)",
}


class DeliveryTables:
    """Output tables for CSV ingestion: valid `records`, `quarantine` and a per-file `ledger`.

    All have unique keys. Each (file_name, line_no) is loaded at most once, so `records` is
    append-only. A line that arrives before its file's header is quarantined with reason 'header'.
    It is revalidated once a valid header arrives, and upserting a null reason releases it.
    """

    def __init__(self, out: Folder) -> None:
        record_schema = {
            **_LINE_KEY_SCHEMA,
            "split": "string",
            **LABELLED_LISTING_SCHEMA,
        }
        quarantine_schema = {
            **_LINE_KEY_SCHEMA,
            "reason": "string",
            "line_text": "string",
        }
        count_columns = dict.fromkeys(_LEDGER_DELTAS, "bigint")
        ledger_schema = {"file_name": "string", "split": "string", **count_columns}
        self.records = BatchTable(out / "records", record_schema)
        self.quarantine = BatchTable(out / "quarantine", quarantine_schema, LINE_KEY)
        self.ledger = BatchTable(out / "ledger", ledger_schema, ("file_name",))

    def bad_lines(self) -> DataFrame:
        return self.quarantine.read().filter("reason IS NOT NULL")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, reading only table state written by earlier batches."""
        with cached(batch_df):
            received_counts = aggregate(
                batch_df.filter("NOT is_new"), ["file_name"], {"n_resent": "count(*)"}
            )
            prev_ledger_df = self.ledger.read(before=batch_id).join(
                received_counts, "file_name", "semi"
            )
            new_df = batch_df.filter("is_new").drop("is_new")
            with cached(self._judge(new_df, prev_ledger_df, batch_id)) as validated_df:
                deltas_df = validated_df.selectExpr(
                    "file_name", "split", *to_select_exprs(_LEDGER_DELTAS)
                )
                entries_df = deltas_df.union(prev_ledger_df).unionByName(
                    received_counts, allowMissingColumns=True
                )
                sum_exprs = {column: f"sum({column})" for column in _LEDGER_DELTAS}
                ledger_df = aggregate(
                    entries_df, ["file_name"], {"split": "max(split)", **sum_exprs}
                )
                quarantine_updates_df = validated_df.filter(
                    "reason IS NOT NULL OR waited"
                )
                write_tasks = [
                    lambda: self.records.write(
                        validated_df.filter("is_record"), batch_id
                    ),
                    lambda: self.quarantine.write(quarantine_updates_df, batch_id),
                    lambda: self.ledger.write(ledger_df, batch_id),
                ]
                run_concurrently(batch_df.sparkSession, write_tasks)

    def _judge(
        self, new_df: DataFrame, prev_ledger_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Validate new lines and revalidate quarantined lines whose header is in this batch."""
        new_headers = find_valid_headers(new_df)
        lines_df = new_df.selectExpr("*", "false AS waited")
        late_headers = new_headers.join(prev_ledger_df, "file_name", "semi")
        late_files = Lookup.of(
            late_headers.selectExpr("file_name", "true AS waited"), ["file_name"]
        )
        if late_files.n_keys:
            quarantined_df = self.quarantine.read(before=batch_id).drop("reason")
            lines_df = lines_df.unionByName(
                late_files.attach(quarantined_df).filter("waited")
            )
        known_headers = prev_ledger_df.filter("split IS NOT NULL").select(
            "file_name", "split"
        )
        return validate_lines(lines_df, new_headers.union(known_headers))


def stream_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest incoming CSV lines and return the ledger of per-file line counts by outcome.

    Deduplication has no watermark, so resent lines are dropped however late they arrive and the
    RocksDB state retains every line key. The resent count is total lines received minus new lines.
    """
    out = Folder.for_job(spark, out_dir, "stream_csv_deliveries")
    lines_df = stream_table(spark, data_dir, "csv_lines", files_per_batch)
    deduped_df = lines_df.dropDuplicates(list(LINE_KEY)).selectExpr(
        "*", "true AS is_new"
    )
    received_df = lines_df.selectExpr("file_name", "false AS is_new")
    tables = DeliveryTables(out)
    process_available(
        deduped_df.unionByName(received_df, allowMissingColumns=True),
        out,
        tables.update,
    )
    return tables.ledger.read()
