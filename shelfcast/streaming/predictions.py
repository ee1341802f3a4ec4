"""Streaming jobs that score and stack imported predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.errors import mae, mse
from shelfcast.functions.sql import explode_records, literal
from shelfcast.models.ensemble import STACK_ALPHA
from shelfcast.models.ridge import Ridge
from shelfcast.models.training import Design, TrainingData
from shelfcast.operators.frames import aggregate
from shelfcast.operators.step import apply_steps, load_steps, save_steps
from shelfcast.plans.imported import IS_COMPLETE, read_oof_predictions, join_targets
from shelfcast.schema import IMPORTED_MODELS
from shelfcast.sources.tables import read_raw_table, read_table
from shelfcast.storage.folders import Folder
from shelfcast.storage.scratch import cached
from shelfcast.streaming.batches import (
    INITIAL_BATCH,
    BatchTable,
    process_available,
    stream_table,
)
from shelfcast.streaming.ranged import RangeSortedTable

SUBMISSION_SCHEMA = {"row_id": "bigint", "y": "double", "is_filled": "boolean"}
MODEL_SCORES_SCHEMA = {
    "model_name": "string",
    "n_rows": "bigint",
    "n_folds": "int",
    "mae": "double",
    "rmse": "double",
    "r2": "double",
    "fold_mean_mae": "double",
}
_FOLD_AGGREGATES = {
    "n": "count(*)",
    "mean": "avg(target)",
    "variance": "var_pop(target)",
    "lowest": "min(target)",
    "highest": "max(target)",
    **{f"mae_{model}": mae("target", model) for model in IMPORTED_MODELS},
    **{f"mse_{model}": mse("target", model) for model in IMPORTED_MODELS},
}


def stream_stack_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert stacked predictions into a copy of the submission template as base predictions arrive.

    The first run fits the stacking model and saves it to `stack`. Predictions with no template row
    are recorded in `unmatched`. Counts of unmatched predictions and unfilled rows are reported.
    """
    out = Folder.for_job(spark, out_dir, "stream_stack_submission")
    model_folder = out / "stack"
    if not model_folder.is_written():
        training_data = TrainingData(
            read_oof_predictions(spark, data_dir), Design(IMPORTED_MODELS)
        )
        save_steps(Ridge(STACK_ALPHA).fit(training_data).steps("y"), model_folder)
    stack_steps = load_steps(model_folder)

    submission = BatchTable(out / "submission", SUBMISSION_SCHEMA, ("row_id",))
    unmatched = BatchTable(out / "unmatched", {"row_id": "bigint"})
    template = RangeSortedTable.read_or_write(
        out / "template", lambda: read_raw_table(spark, data_dir, "submission_template")
    )
    if not submission.has(INITIAL_BATCH):
        submission.write(
            template.table.selectExpr("*", "false AS is_filled"), INITIAL_BATCH
        )

    def upsert_predictions(batch_df: DataFrame, batch_id: int) -> None:
        template_ids_df = template.matching(batch_df).selectExpr(
            "row_id", "true AS is_filled"
        )
        stacked_df = apply_steps(batch_df, stack_steps).selectExpr(
            "row_id", "y", f"{IS_COMPLETE} AS is_complete"
        )
        with cached(stacked_df.join(template_ids_df, "row_id", "left")) as joined_df:
            submission.write(joined_df.filter("is_filled AND is_complete"), batch_id)
            unmatched.write(joined_df.filter("is_filled IS NULL"), batch_id)

    process_available(
        stream_table(spark, data_dir, "imported_test", files_per_batch),
        out,
        upsert_predictions,
    )
    submission_df = submission.read()
    gap_counts = {
        "n_unfilled_rows": submission_df.filter("NOT is_filled").count(),
        "n_unmatched_predictions": unmatched.read().count(),
    }
    out.report("submission_gaps", gap_counts)
    return submission_df


def stream_model_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute running error metrics for each imported model's out-of-fold predictions.

    The first run materializes `targets`. Each batch is joined to its targets and merged into the
    per-fold aggregates in `fold_totals`, from which `model_scores` is recomputed.
    """
    out = Folder.for_job(spark, out_dir, "stream_model_scores")
    targets = RangeSortedTable.read_or_write(
        out / "targets",
        lambda: read_table(spark, data_dir, "train_rows").select("row_id", "target"),
    )
    totals_schema = {"fold": "int", **dict.fromkeys(_FOLD_AGGREGATES, "double")}
    totals = BatchTable(out / "fold_totals", totals_schema, ("fold",))
    scores = BatchTable(out / "model_scores", MODEL_SCORES_SCHEMA, ("model_name",))

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = join_targets(batch_df, targets.matching(batch_df))
        partials_df = aggregate(labelled_df, ["fold"], _FOLD_AGGREGATES).union(
            totals.read(before=batch_id)
        )
        with cached(_merge_partial_aggregates(partials_df)) as folds_df:
            totals.write(folds_df, batch_id)
            scores.write(_pool_fold_scores(folds_df), batch_id)

    process_available(
        stream_table(spark, data_dir, "imported_oof", files_per_batch),
        out,
        update_scores,
    )
    return scores.read()


def _merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    """Merge at most two partial aggregates per fold: the previous totals and the new batch."""
    weighted_exprs = {name: f"sum(n * {name}) / sum(n)" for name in _FOLD_AGGREGATES}
    weighted_exprs[
        "variance"
    ] += " + min(n) * max(n) * pow((max(mean) - min(mean)) / sum(n), 2)"
    unweighted_exprs = {
        "n": "sum(n)",
        "lowest": "min(lowest)",
        "highest": "max(highest)",
    }
    return aggregate(parts, ["fold"], weighted_exprs | unweighted_exprs)


def _pool_fold_scores(folds: DataFrame) -> DataFrame:
    """Pool each model's fold metrics. Target variance is within-fold plus between-fold variance."""
    errors_expr = explode_records(
        {
            "model_name": literal(model),
            "fold_mae": f"mae_{model}",
            "fold_mse": f"mse_{model}",
        }
        for model in IMPORTED_MODELS
    )
    global_mean = "sum(n * mean) OVER (PARTITION BY model_name) / sum(n) OVER (PARTITION BY model_name)"
    model_folds_df = folds.selectExpr(
        "n", "mean", "variance", "lowest", "highest", errors_expr
    )
    unexplained_ratio = (
        "try_divide(sum(n * fold_mse), sum(n * (variance + pow(mean - overall, 2))))"
    )
    return aggregate(
        model_folds_df.selectExpr("*", f"{global_mean} AS overall"),
        ["model_name"],
        {
            "n_rows": "sum(n)",
            "n_folds": "count(*)",
            "mae": "sum(n * fold_mae) / sum(n)",
            "rmse": "sqrt(sum(n * fold_mse) / sum(n))",
            "r2": f"IF(min(lowest) < max(highest), 1 - {unexplained_ratio}, NULL)",
            "fold_mean_mae": "avg(fold_mae)",
        },
    )
