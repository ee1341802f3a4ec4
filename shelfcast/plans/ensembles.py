"""Jobs that score, stack and blend the imported models, and write their submissions.

Scored rows are the out-of-fold rows that have all twelve predictions and a target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.errors import mae
from shelfcast.functions.numeric import arithmetic_mean
from shelfcast.functions.sql import explode_records, literal
from shelfcast.models.blending import score_candidates
from shelfcast.models.ensemble import AVERAGE, BLEND, STACK, Ensemble, fit_stack
from shelfcast.models.pseudo_labels import with_pseudo_labels
from shelfcast.models.validation import ROW_COLUMNS
from shelfcast.operators.frames import create_small_df
from shelfcast.operators.ordering import number_rows
from shelfcast.operators.scoring import (
    ROUNDED_MAE,
    best_per_family,
    model_scores,
    rank_by_error,
    regression_scores,
)
from shelfcast.operators.splits import IS_TEST, union_splits, tag_split
from shelfcast.plans.imported import (
    build_manual_blend_expr,
    blend_test_predictions,
    read_oof_predictions,
    materialize_oof_predictions,
    union_test_predictions,
)
from shelfcast.schema import IMPORTED_MODELS, ROW_KEY, TEST, TRAIN
from shelfcast.sources.submissions import write_submissions
from shelfcast.sources.tables import read_table, read_tables
from shelfcast.storage.folders import Folder
from shelfcast.storage.scratch import checkpoint

SUBMITTED_MODELS = ("linear_1", "spline_1", "net_1", "kernel_1")
ENSEMBLES = (STACK, AVERAGE, BLEND)


def model_scores_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each imported model's error metrics per outlet to show where it underperforms."""
    oof = read_oof_predictions(spark, data_dir, "outlet_id").filter(
        "outlet_id IS NOT NULL"
    )
    scores = model_scores(oof, IMPORTED_MODELS, ["outlet_id"])
    return scores.select("model_name", "outlet_id", "n_rows", "mae", "rmse", "r2")


def best_in_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imported model with the lowest out-of-fold error in each family."""
    return best_per_family(
        model_scores(read_oof_predictions(spark, data_dir), IMPORTED_MODELS)
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the imported models and their stack by pooled out-of-fold MAE."""
    oof = materialize_oof_predictions(spark, data_dir)
    stacked = fit_stack(oof, IMPORTED_MODELS).predict(oof, STACK)
    return rank_models(stacked, [*IMPORTED_MODELS, STACK])


def stack_ridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict with the ridge stack: out of fold for scored rows, from one refit for test rows."""
    predictions = _predict_with_stack(spark, data_dir).selectExpr(
        *ROW_COLUMNS, f"{STACK} AS prediction"
    )
    out_folder = Folder.for_job(spark, out_dir, "stack_ridge")
    out_folder.report(
        "out_of_fold_errors", regression_scores(predictions).first().asDict()
    )
    return predictions


def simple_average(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the model and stack predictions with equal weights, as a baseline for blending."""
    average_expr = f"{arithmetic_mean([*IMPORTED_MODELS, STACK])} AS prediction"
    predictions = _predict_with_stack(spark, data_dir).selectExpr(
        *ROW_KEY, "target", average_expr
    )
    out_folder = Folder.for_job(spark, out_dir, "simple_average")
    out_folder.report(
        "out_of_fold_errors", regression_scores(predictions).first().asDict()
    )
    return predictions.drop("target")


def weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend all out-of-fold and test predictions using the manual weights."""
    oof, test = read_tables(spark, data_dir, "imported_oof", "imported_test")
    blend_expr = f"{build_manual_blend_expr(spark, data_dir)} AS prediction"
    return union_splits(oof, test).selectExpr(*ROW_KEY, blend_expr)


def score_blend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidate weight vectors and rank them by out-of-fold MAE."""
    candidates = read_table(spark, data_dir, "blend_candidates")
    oof = materialize_oof_predictions(spark, data_dir)
    scores = checkpoint(score_candidates(oof, IMPORTED_MODELS, candidates))
    with_sort_keys = scores.selectExpr(
        "*", "mae IS NULL AS unscored", f"{ROUNDED_MAE} AS rounded"
    )
    ranked = number_rows(with_sort_keys, ["unscored", "rounded", "candidate_id"])
    rank_expr = "CAST(IF(unscored, NULL, position + 1) AS INT) AS place"
    return ranked.selectExpr(*scores.columns, rank_expr)


def optimize_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blend weights for the models and their stack that minimize out-of-fold MAE.

    `report_rank` ranks only weights above 1%; smaller weights are still part of the blend.
    """
    blend = Ensemble.fit(
        materialize_oof_predictions(spark, data_dir), IMPORTED_MODELS
    ).blend
    ranks = {name: rank for rank, name in enumerate(blend.leading(), 1)}
    return create_small_df(
        spark,
        [
            (name, order, weight, blend.mae, ranks.get(name))
            for order, (name, weight) in enumerate(blend.weights.items(), 1)
        ],
        {
            "model_name": "string",
            "model_order": "int",
            "weight": "double",
            "blend_mae": "double",
            "report_rank": "int",
        },
    )


def ensemble_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MAE of each model, the stack, the simple average and the optimized blend."""
    oof = materialize_oof_predictions(spark, data_dir)
    predictions = Ensemble.fit(oof, IMPORTED_MODELS).predict(oof)
    return compare_with_blend(predictions, IMPORTED_MODELS)


def ensemble_and_submit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict scored and test rows with all three ensembles; write blend and stack submissions."""
    oof = materialize_oof_predictions(spark, data_dir)
    ensemble = Ensemble.fit(oof, IMPORTED_MODELS)
    out_folder = Folder.for_job(spark, out_dir, "ensemble_and_submit")
    predictions = ensemble.predict(union_test_predictions(oof, data_dir))
    written_df = (out_folder / "predictions").write(
        predictions.selectExpr(*ROW_KEY, "target", *ENSEMBLES)
    )

    out_folder.report("blend_weights", ensemble.blend.leading())
    out_folder.report_table(
        "ensemble_errors", model_scores(written_df, ENSEMBLES).drop("model_order")
    )
    template = read_table(spark, data_dir, "submission_template")
    write_submissions(template, written_df.filter(IS_TEST), [BLEND, STACK], out_folder)
    return written_df.toDF(*ROW_KEY, "target", "stacked", "averaged", "blended")


def write_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Sequence[str] = SUBMITTED_MODELS,
) -> DataFrame:
    """Write each model's submission and return the filled template rows with a `written` flag."""
    template, predictions = read_tables(
        spark, data_dir, "submission_template", "imported_test"
    )
    out_folder = Folder.for_job(spark, out_dir, "write_submission")
    submissions = write_submissions(template, predictions, models, out_folder)
    records = [
        {
            "model_name": literal(model),
            "y": model,
            "written": literal(model in submissions.written),
        }
        for model in models
    ]
    unpivoted = submissions.filled.selectExpr("row_id", explode_records(records))
    return unpivoted.select("model_name", "row_id", "y", "written")


def pseudo_label_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled train rows with the test rows pseudo-labelled by the manual blend."""
    train, test = read_tables(spark, data_dir, "train_rows", "test_rows")
    test_with_predictions = test.join(blend_test_predictions(spark, data_dir), "row_id")
    return with_pseudo_labels(
        tag_split(train, TRAIN), tag_split(test_with_predictions, TEST), "base"
    )


def rank_models(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Rank prediction columns by pooled error, breaking ties by their order in `models`."""
    ranked = rank_by_error(model_scores(predictions, models))
    return ranked.select("model_name", "place", "mae", "rmse", "r2", "is_best")


def compare_with_blend(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute the MAE of each model and ensemble, and its ratio to the blend's MAE."""
    records = [
        {
            "model_name": literal(name),
            "is_ensemble": literal(name in ENSEMBLES),
            "mae": mae("target", name),
            "ratio_to_blend": f"try_divide({mae('target', name)}, {mae('target', BLEND)})",
        }
        for name in (*models, *ENSEMBLES)
    ]
    return predictions.selectExpr(explode_records(records))


def _predict_with_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    oof = materialize_oof_predictions(spark, data_dir)
    return fit_stack(oof, IMPORTED_MODELS).predict(
        union_test_predictions(oof, data_dir), STACK
    )
