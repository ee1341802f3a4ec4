"""Streaming jobs that update target encodings and preprocess incoming test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import literal
from shelfcast.operators.frames import aggregate, unpivot_levels
from shelfcast.operators.splits import tag_split
from shelfcast.operators.step import apply_steps, load_steps, save_steps
from shelfcast.operators.target_encoding import (
    DEFAULT_SMOOTHING,
    TargetTotals,
    smoothed_mean,
)
from shelfcast.plans.encoding import COARSE_TO_FINE_KEYS
from shelfcast.plans.preparation import fit_cleaning
from shelfcast.schema import TRAIN
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import read_table
from shelfcast.storage.folders import Folder
from shelfcast.streaming.batches import BatchTable, process_available, stream_table

LEVEL_STATISTICS_SCHEMA = {
    "key_column": "string",
    "level": "string",
    "n_rows": "bigint",
    "target_mean": "double",
    "target_std": "double",
}
PREPARED_ROWS_SCHEMA = {
    "row_id": "bigint",
    "fat_label": "string",
    "item_weight": "double",
    "visibility": "double",
    "outlet_size": "string",
    "outlet_id_te": "double",
    "item_type_te": "double",
}
# Constant grouping key shared by all rows; its target mean is the prior.
_OVERALL = "_overall"


def stream_target_encodings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    smoothing: float = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Compute running target statistics and smoothed means per outlet, item type and product.

    Each batch upserts its affected levels into `level_statistics`. The encoding is computed at
    read time because it also depends on the global mean, which changes with every batch.
    """
    out = Folder.for_job(spark, out_dir, "stream_target_encodings")
    train_stream = stream_table(spark, data_dir, "train_rows", files_per_batch)
    labelled_df = train_stream.filter("target IS NOT NULL").selectExpr(
        "*", f"'' AS {_OVERALL}"
    )
    levels_df = unpivot_levels(
        labelled_df, [*COARSE_TO_FINE_KEYS, _OVERALL], ["target"]
    )
    running_stats_df = aggregate(
        levels_df.filter("level IS NOT NULL").withColumnRenamed(
            "column_name", "key_column"
        ),
        ["key_column", "level"],
        {
            "n_rows": "count(*)",
            "target_mean": "avg(target)",
            "target_std": "stddev(target)",
        },
    )
    table = BatchTable(
        out / "level_statistics", LEVEL_STATISTICS_SCHEMA, ("key_column", "level")
    )
    process_available(running_stats_df, out, table.write, "update")

    stats_df = table.read()
    is_overall = f"key_column = {literal(_OVERALL)}"
    overall_row = stats_df.filter(is_overall).first()
    prior = literal(overall_row and overall_row["target_mean"])
    encoding_expr = smoothed_mean("n_rows * target_mean", "n_rows", prior, smoothing)
    return stats_df.filter(f"NOT {is_overall}").selectExpr(
        "*", f"{encoding_expr} AS encoded"
    )


def stream_prepare_test_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean and encode incoming test rows using steps fitted on the training data only.

    The first run saves the fitted steps to `preparation` and later runs reuse them, so all rows in
    `prepared_rows` are transformed consistently.
    """
    out = Folder.for_job(spark, out_dir, "stream_prepare_test_rows")
    steps_folder = out / "preparation"
    if not steps_folder.is_written():
        train_df = tag_split(read_table(spark, data_dir, "train_rows"), TRAIN)
        fit_tasks = [
            lambda: fit_cleaning(train_df),
            lambda: TargetTotals.fit(train_df, ["outlet_id", "item_type"]).encoding(),
        ]
        save_steps(run_concurrently(spark, fit_tasks), steps_folder)
    steps = load_steps(steps_folder)

    table = BatchTable(out / "prepared_rows", PREPARED_ROWS_SCHEMA)
    test_stream = stream_table(spark, data_dir, "test_rows", files_per_batch)
    process_available(
        test_stream,
        out,
        lambda df, batch_id: table.write(apply_steps(df, steps), batch_id),
    )
    return table.read()
