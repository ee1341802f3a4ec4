"""Feature jobs: the full tables from cleaned rows, and each feature group from raw rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.frames import aggregate, unpivot_levels
from shelfcast.operators.group_features import GroupFeature, fit_group_features
from shelfcast.operators.one_hot import OneHot, index_levels
from shelfcast.operators.quantiles import DEFAULT_ACCURACY
from shelfcast.operators.ranks import quantile_bin_counts
from shelfcast.operators.splits import IS_TEST, IS_TRAIN, union_splits, separate_splits
from shelfcast.plans import preparation
from shelfcast.plans.preparation import (
    CODES,
    DEFAULT_FEATURES,
    FLAG_COLUMNS,
    NUMERIC_FEATURES,
    FeatureSettings,
    select_step_output,
    read_listings,
)
from shelfcast.schema import ROW_KEY
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import read_table
from shelfcast.storage.folders import Folder


def build_feature_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Return every cleaned row with its 48 numeric features and active one-hot flag names.

    Writes `train_features` (with the target) and `test_features` (without it). Each table is
    computed from its own split at write time, so no row is featurized or stored twice.
    """
    fitted = preparation.fit_preparation(read_listings(spark, data_dir), settings)
    flags_expr = f"{fitted.one_hot.set_flag_names()} AS flags"
    features = fitted.rows.selectExpr(*ROW_KEY, "target", *NUMERIC_FEATURES, flags_expr)
    out = Folder.for_job(spark, out_dir, "build_feature_tables")
    tables = zip(
        ("train_features", "test_features"), separate_splits(features), strict=True
    )
    train, test = run_concurrently(
        spark, [partial((out / name).write, df) for name, df in tables]
    )
    counts = {"numeric": len(NUMERIC_FEATURES), "flags": fitted.one_hot.n_flags}
    out.report("feature_count", {**counts, "total": sum(counts.values())})
    return union_splits(train, test)


def outlet_and_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive outlet age, ordinal codes, grocery flag, item category and category x outlet type."""
    return select_step_output(CODES, read_listings(spark, data_dir))


def price_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the list price by each of five outlet attributes and by the item weight."""
    return select_step_output(
        preparation.PRICE_INTERACTIONS, CODES.apply(read_listings(spark, data_dir))
    )


def price_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the square, log and square root of the list price, and the price per unit weight."""
    return select_step_output(
        preparation.PRICE_TRANSFORMS, read_listings(spark, data_dir)
    )


def group_mean_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and visibility deviations from outlet, item and (item type, outlet) means."""
    return _build_group_features(spark, data_dir, preparation.MEAN_DEVIATIONS)


def group_mean_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratios of visibility to its item type mean and of price to its outlet mean."""
    return _build_group_features(spark, data_dir, preparation.MEAN_RATIOS)


def group_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings for each row's outlet and for its (item, outlet) pair."""
    return _build_group_features(spark, data_dir, preparation.FREQUENCIES)


def outlet_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlet's price coefficient of variation, which is low for a specialised shop."""
    return _build_group_features(spark, data_dir, preparation.PRICE_SPREAD)


def item_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, minimum and maximum price of each row's item."""
    return _build_group_features(spark, data_dir, preparation.ITEM_PRICE_STATISTICS)


def price_rank_in_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentile rank of each price within its outlet, averaging ties."""
    listings = read_listings(spark, data_dir)
    return select_step_output(preparation.fit_price_rank(listings), listings)


def approx_price_rank_in_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate `price_rank_in_outlet` within 0.005, using per-outlet sketches to avoid a sort."""
    listings = read_listings(spark, data_dir)
    return select_step_output(
        preparation.fit_price_rank(listings, DEFAULT_ACCURACY), listings
    )


def price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each price to its exact decile, using right-closed bins numbered from 0."""
    listings = read_listings(spark, data_dir)
    return select_step_output(preparation.fit_price_bins(listings), listings)


def approx_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate upper bound and exact row count of each price decile."""
    bins = quantile_bin_counts(
        read_listings(spark, data_dir), "list_price", 10, DEFAULT_ACCURACY
    )
    return bins.withColumnRenamed("bin_no", "decile")


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted levels of each categorical column with their train and test row counts."""
    levels = unpivot_levels(
        CODES.apply(read_listings(spark, data_dir)), FLAG_COLUMNS, ["split"]
    )
    count_exprs = {"n_train": f"count_if({IS_TRAIN})", "n_test": f"count_if({IS_TEST})"}
    indexed = index_levels(aggregate(levels, ["column_name", "level"], count_exprs))
    return indexed.select("column_name", "level", "level_index", *count_exprs)


def one_hot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's active one-hot flag names and indexes, fitted on both train and test."""
    listings = CODES.apply(read_listings(spark, data_dir))
    one_hot = OneHot.fit(listings, FLAG_COLUMNS)
    return (
        one_hot.step()
        .apply(listings)
        .selectExpr(
            *ROW_KEY,
            f"{one_hot.set_flag_names()} AS flags",
            f"{one_hot.set_flag_numbers()} AS flag_indexes",
            f"{one_hot.n_flags} AS n_flags",
        )
    )


def align_test_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode test rows using only the train levels, and count unseen values per row."""
    train = CODES.apply(read_table(spark, data_dir, "train_rows"))
    one_hot = OneHot.fit(train, FLAG_COLUMNS)
    test = one_hot.step().apply(CODES.apply(read_table(spark, data_dir, "test_rows")))
    return test.selectExpr(
        "row_id",
        f"{one_hot.dense_flags()} AS flag_values",
        f"{one_hot.unseen_count()} AS n_unseen",
    )


def _build_group_features(
    spark: SparkSession, data_dir: str, features: Mapping[str, GroupFeature]
) -> DataFrame:
    listings = read_listings(spark, data_dir)
    return select_step_output(fit_group_features(listings, features), listings)
