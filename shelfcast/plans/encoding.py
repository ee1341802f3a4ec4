"""Jobs that assign folds, build target-based features and evaluate their predictive power."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.errors import mae, rmse
from shelfcast.functions.folds import DEFAULT_SEED, hash_fold
from shelfcast.functions.sql import explode_records, literal
from shelfcast.operators.group_features import fit_group_features
from shelfcast.operators.scoring import rank_by_error, regression_scores
from shelfcast.operators.splits import assign_equal_folds, tag_split
from shelfcast.operators.step import Step
from shelfcast.operators.target_encoding import DEFAULT_SMOOTHING, TargetTotals
from shelfcast.plans.matrix import MODEL_FOLDS, TUNING_FOLDS
from shelfcast.plans.preparation import (
    CODES,
    CROSS_KEY,
    DEFAULT_FEATURES,
    ENCODED_KEYS,
    LABEL_STATISTICS,
    fit_price_bins,
    select_step_output,
    read_listings,
)
from shelfcast.schema import ROW_KEY, TRAIN
from shelfcast.sources.tables import read_table

FOLDS = DEFAULT_FEATURES.encoding_folds
# Ordered from low to high cardinality.
COARSE_TO_FINE_KEYS = ("outlet_id", "item_type", "item_id")
SMOOTHING_GRID = (1, 5, 20, 100, 500)


def assign_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign train rows to folds by hash: five folds for encoding and tuning, ten for models."""
    fold_exprs = (
        f"{hash_fold('row_id', n, seed)} AS fold_{n}"
        for n in (TUNING_FOLDS, MODEL_FOLDS)
    )
    return read_table(spark, data_dir, "train_rows").selectExpr("row_id", *fold_exprs)


def equal_size_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split train rows, in seeded random order, into ten folds whose sizes differ by at most one."""
    row_ids = read_table(spark, data_dir, "train_rows").select("row_id")
    return assign_equal_folds(row_ids, "row_id", MODEL_FOLDS, seed)


def smoothed_target_encoding(
    spark: SparkSession, data_dir: str, smoothing: float = DEFAULT_SMOOTHING
) -> DataFrame:
    """Encode five categorical test columns as train target means smoothed towards the global mean."""
    keys = ("outlet_id", "item_type", "outlet_type", "outlet_tier", "item_cat")
    train = CODES.apply(read_table(spark, data_dir, "train_rows"))
    encoding = TargetTotals.fit(train, keys).encoding(smoothing)
    test = CODES.apply(read_table(spark, data_dir, "test_rows"))
    return encoding.apply(test).selectExpr("row_id", *encoding.columns)


def oof_target_encoding(
    spark: SparkSession, data_dir: str, smoothing: float = DEFAULT_SMOOTHING
) -> DataFrame:
    """Encode six categorical columns as smoothed target means, out of fold for train rows."""
    listings = read_listings(spark, data_dir)
    prepared = Step.merge([CODES, fit_price_bins(listings), FOLDS.assignment()]).apply(
        listings
    )
    totals = TargetTotals.fit(prepared, ENCODED_KEYS, folds=FOLDS)
    return select_step_output(totals.encoding(smoothing), prepared)


def cross_target_encoding(
    spark: SparkSession, data_dir: str, smoothing: float = DEFAULT_SMOOTHING
) -> DataFrame:
    """Cross item category with outlet type and add its smoothed out-of-fold target encoding."""
    prepared = Step.merge([CODES, FOLDS.assignment()]).apply(
        read_listings(spark, data_dir)
    )
    encoding = TargetTotals.fit(prepared, [CROSS_KEY], folds=FOLDS).encoding(smoothing)
    return encoding.apply(prepared).selectExpr(*ROW_KEY, CROSS_KEY, *encoding.columns)


def label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train target statistics per outlet, item type and item, including a row's own label."""
    listings = read_listings(spark, data_dir)
    return select_step_output(fit_group_features(listings, LABEL_STATISTICS), listings)


def oof_label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `label_statistics` out of fold, so a row's label does not leak into its features."""
    listings = FOLDS.assignment().apply(read_listings(spark, data_dir))
    return select_step_output(
        fit_group_features(listings, LABEL_STATISTICS, FOLDS), listings
    )


def encoding_error_by_outlet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the out-of-fold outlet encoding as a standalone predictor, per outlet type."""
    labelled = _read_labelled_rows(spark, data_dir)
    encoded = (
        TargetTotals.fit(labelled, ["outlet_id"], folds=FOLDS)
        .encoding()
        .apply(labelled)
    )
    with_outlet_type = encoded.filter("outlet_type IS NOT NULL")
    return regression_scores(with_outlet_type, "outlet_id_te", ["outlet_type"])


def smoothing_sweep(
    spark: SparkSession, data_dir: str, smoothings: Sequence[int] = SMOOTHING_GRID
) -> DataFrame:
    """Compute the out-of-fold encoding error by key and smoothing, flagging the best per key."""
    labelled = _read_labelled_rows(spark, data_dir)
    totals = TargetTotals.fit(labelled, COARSE_TO_FINE_KEYS, folds=FOLDS)
    encodings, records = {}, []
    for key in COARSE_TO_FINE_KEYS:
        for smoothing in smoothings:
            name = f"encoding_{len(encodings)}"
            encodings[name] = totals.mean(key, smoothing)
            metrics = {"mae": mae("target", name), "rmse": rmse("target", name)}
            records.append(
                {"key_column": literal(key), "smoothing": str(smoothing), **metrics}
            )
    scores = totals.step(encodings).apply(labelled).selectExpr(explode_records(records))
    return rank_by_error(scores, "smoothing", ["key_column"]).drop("place")


def label_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the in-sample and out-of-fold MAE of each key's unsmoothed target mean.

    The gap shows how much of a label statistic's apparent accuracy is due to target leakage.
    """
    labelled = _read_labelled_rows(spark, data_dir)
    totals = TargetTotals.fit(labelled, COARSE_TO_FINE_KEYS, folds=FOLDS)
    columns, records = {}, []
    for key in COARSE_TO_FINE_KEYS:
        columns[f"{key}_size"] = totals.count(key, in_sample=True)
        columns[f"{key}_in_sample"] = totals.mean(key, 0, in_sample=True)
        columns[f"{key}_held_out"] = totals.mean(key, 0)
        records.append(
            {
                "key_column": literal(key),
                "n_groups": f"{totals.lookups[key].n_keys}L",
                "n_single": f"count_if({key}_size = 1)",
                "in_sample_mae": mae("target", f"{key}_in_sample"),
                "oof_mae": mae("target", f"{key}_held_out"),
            }
        )
    return totals.step(columns).apply(labelled).selectExpr(explode_records(records))


def _read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train = tag_split(read_table(spark, data_dir, "train_rows"), TRAIN)
    return FOLDS.assignment().apply(train.filter("target IS NOT NULL"))
