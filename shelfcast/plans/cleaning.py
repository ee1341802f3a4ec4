"""Jobs that clean the raw listings, applying either all cleaning rules or a single one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.imputation import first_non_null_by_key
from shelfcast.operators.quantiles import DEFAULT_ACCURACY
from shelfcast.plans.preparation import (
    FAT_LABELS,
    FILE_ORDER,
    fit_cleaning,
    fit_outlet_size_imputer,
    fit_visibility_imputer,
    fit_weights,
    select_step_output,
    read_listings,
)
from shelfcast.schema import ROW_KEY
from shelfcast.storage.folders import Folder


def clean_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the fat labels, weights, visibilities and outlet sizes of the train and test rows.

    The result is written to `cleaned_rows`.
    """
    listings = read_listings(spark, data_dir)
    out_folder = Folder.for_job(spark, out_dir, "clean_rows")
    return (out_folder / "cleaned_rows").write(fit_cleaning(listings).apply(listings))


def normalize_fat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize known spelling variants of the fat label, keeping the original as `raw_label`."""
    labels = read_listings(spark, data_dir).selectExpr(
        *ROW_KEY, "fat_label AS raw_label", "fat_label"
    )
    return FAT_LABELS.apply(labels)


def impute_weight_cascade(
    spark: SparkSession, data_dir: str, accuracy: int | None = None
) -> DataFrame:
    """Impute missing weights with the item median, falling back to the type, then global median."""
    listings = read_listings(spark, data_dir)
    return select_step_output(
        fit_weights(listings, origin="filled_from", accuracy=accuracy), listings
    )


def approx_weight_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `impute_weight_cascade` with approximate medians: one pass per level at any group size."""
    return impute_weight_cascade(spark, data_dir, DEFAULT_ACCURACY)


def impute_zero_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a visibility of 0, which marks a missing value, with the item type's mean."""
    listings = read_listings(spark, data_dir)
    return select_step_output(
        fit_visibility_imputer(listings, flag="was_zero"), listings
    )


def first_known_outlet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's first non-null size in file order, with the key of its source row."""
    listings = read_listings(spark, data_dir)
    return first_non_null_by_key(
        listings, "outlet_size", "outlet_id", FILE_ORDER, ROW_KEY
    )


def impute_outlet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing outlet sizes with the outlet's first non-null size, defaulting to 'Small'."""
    listings = read_listings(spark, data_dir)
    return select_step_output(
        fit_outlet_size_imputer(listings, origin="filled_from"), listings
    )
