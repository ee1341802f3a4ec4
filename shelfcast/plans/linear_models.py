"""Jobs for the ridge baseline: fitting, cross-validating, tuning, saving and resuming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import literal
from shelfcast.models.ensemble import to_long
from shelfcast.models.pseudo_labels import refine
from shelfcast.models.ridge import Ridge
from shelfcast.models.tuning import best_trial, score_folds
from shelfcast.models.validation import cross_validate, cross_validate_by_fold
from shelfcast.operators.frames import create_small_df
from shelfcast.operators.scoring import regression_scores
from shelfcast.operators.splits import tag_split
from shelfcast.operators.step import Step, apply_steps, load_steps, save_steps
from shelfcast.plans.imported import blend_test_predictions
from shelfcast.plans.matrix import TUNING_FOLDS, ModelMatrix
from shelfcast.plans.preparation import (
    DEFAULT_FEATURES,
    LABEL_STATISTICS,
    FeatureSettings,
    fit_preparation,
    read_listings,
    with_held_out_labels,
)
from shelfcast.schema import TEST
from shelfcast.sources.tables import read_table
from shelfcast.storage.folders import Folder
from shelfcast.storage.scratch import checkpoint

BASELINE = Ridge(5.0)
PENALTY_GRID = (0.1, 1.0, 5.0, 20.0, 100.0, 1_000.0, 10_000.0, 100_000.0)
MATRIX_PENALTIES = (5, 1_000, 100_000)


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on all labelled rows and return the coefficient for each feature index.

    Index -1 is the intercept.
    """
    data = ModelMatrix.build_labelled(spark, data_dir).in_folds()
    coefficients = BASELINE.fit(data).coefficients or [None] * (
        data.design.n_features + 1
    )
    columns = {"feature_index": "int", "coefficient": "double"}
    return create_small_df(spark, enumerate(coefficients, -1), columns)


def ridge_oof(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate the baseline on ten folds, write `predictions` and report error metrics."""
    data = ModelMatrix.build(spark, data_dir).in_folds()
    out = Folder.for_job(spark, out_dir, "ridge_oof")
    predictions = (out / "predictions").write(
        cross_validate({"prediction": BASELINE}, data)
    )
    out.report("out_of_fold_errors", regression_scores(predictions).first().asDict())
    return predictions


def ridge_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's MAE per tuning fold, with the unweighted mean and the pooled MAE."""
    data = ModelMatrix.build_labelled(spark, data_dir).in_folds(TUNING_FOLDS)
    [scores] = score_folds([BASELINE], data)
    per_fold = zip(scores.folds, scores.sizes, scores.maes, strict=True)
    metric_columns = dict.fromkeys(["fold_mae", "cv_mae", "pooled_mae"], "double")
    return create_small_df(
        spark,
        [(*fold, scores.cv_mae, scores.pooled_mae) for fold in per_fold],
        {"fold": "int", "n_rows": "bigint", **metric_columns},
    )


def ridge_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline's out-of-fold errors using 'in_sample' and 'held_out' label statistics.

    In-sample statistics leak a train row's own label, which is unavailable for test rows. The
    held-out errors are therefore the better estimate of test error.
    """
    listings = read_listings(spark, data_dir)
    scores = []
    preparation = fit_preparation(listings)
    matrix = ModelMatrix.of(preparation)
    held_out_columns = {name: f"held_out_{name}" for name in LABEL_STATISTICS}
    # The two matrices differ only in these columns, so build and checkpoint them together.
    combined = with_held_out_labels(
        listings, preparation, DEFAULT_FEATURES.encoding_folds
    )
    checkpointed = checkpoint(
        combined.select(*matrix.features.columns, *held_out_columns.values())
    )
    for name, overrides in (("in_sample", {}), ("held_out", held_out_columns)):
        data = replace(matrix, features=Step(overrides).apply(checkpointed)).in_folds()
        metrics = regression_scores(BASELINE.fit_folds(data).predict(data.labelled))
        scores.append(metrics.selectExpr(f"{literal(name)} AS label_statistics", "*"))
    return reduce(DataFrame.union, scores)


def search_ridge_penalty(
    spark: SparkSession, data_dir: str, penalties: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Return each penalty's five-fold MAE and the best one's pooled MAE on the ten model folds."""
    matrix = ModelMatrix.build_labelled(spark, data_dir)
    trials = [Ridge(alpha) for alpha in penalties]
    scores = score_folds(trials, matrix.in_folds(TUNING_FOLDS))
    best = best_trial(scores, decimals=6)
    [tuned] = score_folds([trials[best]], matrix.in_folds())
    return create_small_df(
        spark,
        [
            (
                trial,
                alpha,
                score.cv_mae,
                trial == best,
                tuned.pooled_mae if trial == best else None,
            )
            for trial, (alpha, score) in enumerate(zip(penalties, scores, strict=True))
        ],
        {
            "trial": "int",
            "alpha": "double",
            "cv_mae": "double",
            "is_best": "boolean",
            "tuned_mae": "double",
        },
    )


def prediction_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate three ridge models and return one prediction column each for ensembling.

    Writes `matrix` in wide format and `predictions` in long format.
    """
    learners = {f"ridge_a{alpha}": Ridge(float(alpha)) for alpha in MATRIX_PENALTIES}
    data = ModelMatrix.build(spark, data_dir).in_folds()
    out = Folder.for_job(spark, out_dir, "prediction_matrix")
    matrix = (out / "matrix").write(cross_validate(learners, data))
    (out / "predictions").write(to_long(matrix, list(learners)))
    return matrix


def resume_ridge_validation(
    out: Folder, data_dir: str, max_new_folds: int | None = None
) -> DataFrame | None:
    """Resume the baseline's cross-validation from any progress saved in `out`."""
    data = ModelMatrix.read_or_build(out / "matrix", data_dir).in_folds()
    return cross_validate_by_fold(BASELINE, data, out / "validation", max_new_folds)


def resume_cross_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stop_after: int = 4
) -> DataFrame:
    """Compute `ridge_oof` predictions in two attempts: stop after `stop_after` folds, then resume.

    The attempts share only the saved folds and features. The `attempt` column records which one
    completed each prediction.
    """
    out = Folder.for_job(spark, out_dir, "resume_cross_validation")
    out.pin_settings({"data_dir": data_dir})
    resume_ridge_validation(out, data_dir, stop_after)
    return resume_ridge_validation(out, data_dir).drop("target")


def save_ridge_model(
    listings: DataFrame, folder: Folder, settings: FeatureSettings = DEFAULT_FEATURES
) -> None:
    """Fit the preprocessing and the baseline, and save every step needed to score raw rows."""
    preparation = fit_preparation(listings, settings, for_new_rows=True)
    matrix = ModelMatrix.for_passes(preparation, listings.filter("target IS NOT NULL"))
    model = BASELINE.fit(matrix.in_folds())
    save_steps([*preparation.steps, matrix.gap_filling(), *model.steps()], folder)


def score_with_saved_model(raw_rows: DataFrame, folder: Folder) -> DataFrame:
    """Score unlabelled raw listings using only a saved model and return (row_id, prediction)."""
    return apply_steps(tag_split(raw_rows, TEST), load_steps(folder)).select(
        "row_id", "prediction"
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the fitted preprocessing and baseline as `model`, reload it and score the test rows."""
    folder = Folder.for_job(spark, out_dir, "saved_model_scoring") / "model"
    save_ridge_model(read_listings(spark, data_dir), folder)
    return score_with_saved_model(read_table(spark, data_dir, "test_rows"), folder)


def pseudo_label_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the manual blend's test predictions with two pseudo-label rounds of the baseline."""
    data = ModelMatrix.build(spark, data_dir).in_folds()
    return refine(data, blend_test_predictions(spark, data_dir), [BASELINE, BASELINE])
