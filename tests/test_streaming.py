"""Streaming results match batch results regardless of input splits, ordering and replays."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans import inputs_sql
from shelfcast.streaming import deliveries, predictions, preparation, results_sql
from shelfcast.streaming.batches import BatchTable
from shelfcast.streaming.ranged import RangeSortedTable
from tests import brute_force
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    physical_plan,
    run_sql,
    table,
    write_tables,
)


@pytest.fixture
def run_in_pieces(spark, tmp_path, out, monkeypatch):
    """Run a streaming job with one input table split into three files, one per micro-batch.

    A failure is injected just after the second batch is written, forcing a replay on restart.
    The last file's modification time is backdated by years.
    """

    def run(job, source_table, tables):
        records = tables.pop(source_table)
        data_dir = write_tables(tmp_path / "data", **tables)
        source_dir = Path(data_dir, f"{source_table}.parquet")
        source_dir.mkdir()
        chunk_size = len(records) // 3 + 1

        def write_chunk(index):
            chunk = records[index * chunk_size : (index + 1) * chunk_size]
            path = source_dir / f"piece_{index}.parquet"
            pq.write_table(make_arrow_table(source_table, chunk), path)
            return path

        def write_then_crash(self, df, batch, original_write=BatchTable.write):
            original_write(self, df, batch)
            raise InterruptedError

        write_chunk(0)
        job(spark, data_dir, out.path, files_per_batch=1)
        write_chunk(1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchTable, "write", write_then_crash)
            job(spark, data_dir, out.path, files_per_batch=1)
        os.utime(write_chunk(2), (1e9, 1e9))
        return job(spark, data_dir, out.path, files_per_batch=1)

    return run


def test_csv_stream_handles_late_headers_and_duplicate_lines(
    run_in_pieces, odd_dir, out
):
    tables = make_edge_case_tables()
    late_header = tables["csv_lines"][0]
    random.Random(0).shuffle(tables["csv_lines"])
    tables["csv_lines"].sort(key=lambda line: line == late_header)
    ledger_df = run_in_pieces(deliveries.stream_csv_deliveries, "csv_lines", tables)

    assert_same_rows(ledger_df, run_sql(odd_dir, results_sql.DELIVERY_LEDGER))
    delivery_tables = deliveries.DeliveryTables(out)
    expected_records = run_sql(odd_dir, inputs_sql.DELIVERED_RECORDS).drop_columns(
        "position"
    )
    assert_same_rows(delivery_tables.records.read(), expected_records)
    assert_same_rows(
        delivery_tables.bad_lines(), run_sql(odd_dir, inputs_sql.QUARANTINED_LINES)
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(out.path, "checkpoint", "offsets", "0").read_text()
    )


@pytest.mark.parametrize(
    ("job", "streamed", "statement"),
    [
        (
            preparation.stream_target_encodings,
            "train_rows",
            results_sql.LEVEL_ENCODINGS,
        ),
        (
            preparation.stream_prepare_test_rows,
            "test_rows",
            results_sql.PREPARED_TEST_ROWS,
        ),
        (
            predictions.stream_model_scores,
            "imported_oof",
            results_sql.RUNNING_MODEL_SCORES,
        ),
    ],
    ids=["target_encodings", "prepared_rows", "model_scores"],
)
def test_restarts_do_not_drop_or_duplicate_rows(
    run_in_pieces, odd_dir, job, streamed, statement
):
    assert_same_rows(
        run_in_pieces(job, streamed, make_edge_case_tables()),
        run_sql(odd_dir, statement),
    )


def test_submission_is_updated_as_predictions_arrive(run_in_pieces, odd_dir, out):
    tables = make_edge_case_tables()
    template = [*tables["submission_template"][2:], {"row_id": 9_999, "y": 1.25}]
    tables["submission_template"] = template
    submission_df = run_in_pieces(
        predictions.stream_stack_submission, "imported_test", tables
    )

    stack_preds = brute_force.stacked_rows(odd_dir)["stack"]["test"]
    expected = {
        row["row_id"]: stack_preds.get(row["row_id"], row["y"]) for row in template
    }
    rows = submission_df.collect()
    assert len(rows) == len(template)
    assert {row.row_id: row.y for row in rows} == pytest.approx(expected)
    assert all(row.is_filled == (row.row_id in stack_preds) for row in rows)
    assert out.read_report("submission_gaps") == {
        "n_unfilled_rows": sum(row_id not in stack_preds for row_id in expected),
        "n_unmatched_predictions": 2,
    }


def test_snapshots_limit_batches_merged_on_read(spark, out):
    batch_table = BatchTable(
        out, {"key": "int", "value": "int"}, ("key",), snapshot_every=3
    )
    for batch in range(4):
        batch_table.write(
            table(spark, "key int, value int", [(-1, batch), (batch, batch)]), batch
        )
    assert dict(batch_table.read().collect()) == {-1: 3, 0: 0, 1: 1, 2: 2, 3: 3}
    assert dict(batch_table.read(before=2).collect()) == {-1: 1, 0: 0, 1: 1}
    assert {path.split("/")[-3] for path in batch_table.read().inputFiles()} == {
        "batch_2",
        "batch_3",
    }


def test_static_table_lookup_pushes_down_range_filters_and_avoids_shuffle(spark, out):
    static_table = RangeSortedTable.read_or_write(
        out, lambda: spark.range(-50, 9_000).toDF("row_id")
    )
    matched_df = static_table.matching(
        table(spark, "row_id bigint", zip([-7, 3, 5, 8_000, 9_999]))
    )
    plan = physical_plan(matched_df)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "PushedFilters: [Or(" in plan
    assert sorted(matched_df.collect()) == [(-7,), (3,), (5,), (8_000,)]
    assert static_table.matching(table(spark, "row_id bigint", [])).collect() == []
