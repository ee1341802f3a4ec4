"""Feature pipeline for raw listings: cleaning rules, feature definitions and fitting.

Feature statistics are computed over train and test rows together. Target statistics use only
train rows, because test rows are unlabelled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schema
from shelfcast.functions import categorical, numeric
from shelfcast.functions.folds import DEFAULT_SEED
from shelfcast.operators import imputation
from shelfcast.operators.frames import repartition_if_small
from shelfcast.operators.group_features import (
    dispersion,
    fit_group_features,
    frequency,
    mean_deviation,
    mean_ratio,
    statistic,
)
from shelfcast.operators.one_hot import OneHot
from shelfcast.operators.ranks import (
    fit_indexed_percentile_rank,
    fit_packed_percentile_rank,
    fit_percentile_rank,
    fit_quantile_bins,
    fit_sketched_percentile_rank,
)
from shelfcast.operators.splits import IS_TEST, Folds, union_splits
from shelfcast.operators.step import Step, apply_steps
from shelfcast.operators.target_encoding import DEFAULT_SMOOTHING, TargetTotals
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import read_tables

# Source file order: train before test, then by row_id.
FILE_ORDER = (IS_TEST, "row_id")
WEIGHT_IMPUTATION_KEYS = {"item": "item_id", "type": "item_type"}
FAT_LABELS = Step(
    {"fat_label": categorical.recode("fat_label", schema.FAT_LABEL_SPELLINGS)}
)

CODES = Step(
    {
        "outlet_age": numeric.age("opened_year", schema.AGE_AS_OF_YEAR),
        "size_ord": categorical.ordinal_encode("outlet_size", schema.OUTLET_SIZES),
        "tier_ord": categorical.ordinal_encode("outlet_tier", schema.OUTLET_TIERS),
        "type_ord": categorical.ordinal_encode("outlet_type", schema.OUTLET_TYPES),
        "is_grocery": categorical.indicator("outlet_type", schema.GROCERY_TYPE),
        "item_cat": categorical.category_from_id("item_id"),
        "cat_x_outlet": categorical.cross_key(
            [categorical.category_from_id("item_id"), "outlet_type"]
        ),
    }
)
PRICE_INTERACTIONS = Step(
    {
        "price_x_type": numeric.product("list_price", "type_ord"),
        "price_x_grocery": numeric.product("list_price", "is_grocery"),
        "price_x_age": numeric.product("list_price", "outlet_age"),
        "price_x_tier": numeric.product("list_price", "tier_ord"),
        "price_x_size": numeric.product("list_price", "size_ord"),
        "price_x_weight": numeric.product("list_price", "item_weight"),
    }
)
PRICE_TRANSFORMS = Step(
    {
        "price_squared": numeric.square("list_price"),
        "price_log": numeric.log1p("list_price"),
        "price_sqrt": numeric.safe_sqrt("list_price"),
        "price_per_weight": numeric.ratio("list_price", "item_weight"),
    }
)
MEAN_DEVIATIONS = {
    "price_dev_outlet": mean_deviation("list_price", "outlet_id"),
    "vis_dev_outlet": mean_deviation("visibility", "outlet_id"),
    "price_dev_item": mean_deviation("list_price", "item_id"),
    "price_dev_type_outlet": mean_deviation("list_price", "item_type", "outlet_id"),
}
MEAN_RATIOS = {
    "vis_ratio_type": mean_ratio("visibility", "item_type"),
    "price_ratio_outlet": mean_ratio("list_price", "outlet_id"),
}
FREQUENCIES = {
    "outlet_item_count": frequency("item_id", "outlet_id"),
    "item_outlet_freq": frequency("list_price", "item_id", "outlet_id"),
}
PRICE_SPREAD = {"outlet_price_diversity": dispersion("list_price", "outlet_id")}
PRICE_RANK = ("list_price", ["outlet_id"], "price_pct_in_outlet")
ITEM_PRICE_STATISTICS = {
    "item_price_mean": statistic("avg", "list_price", "item_id"),
    "item_price_std": statistic("stddev", "list_price", "item_id"),
    "item_price_min": statistic("min", "list_price", "item_id"),
    "item_price_max": statistic("max", "list_price", "item_id"),
}
LABEL_STATISTICS = {
    "outlet_y_mean": statistic("avg", "target", "outlet_id"),
    "outlet_y_std": statistic("stddev", "target", "outlet_id"),
    "outlet_y_median": statistic("median", "target", "outlet_id"),
    "type_y_mean": statistic("avg", "target", "item_type"),
    "type_y_std": statistic("stddev", "target", "item_type"),
    "item_y_mean": statistic("avg", "target", "item_id"),
    "item_y_std": statistic("stddev", "target", "item_id", fill=0),
    "item_y_count": statistic("count", "target", "item_id", fill=0),
}
ENCODED_KEYS = (
    "outlet_id",
    "item_type",
    "outlet_type",
    "item_cat",
    "outlet_tier",
    "price_bin",
)
CROSS_KEY = "cat_x_outlet"
FLAG_COLUMNS = (
    "fat_label",
    "item_type",
    "outlet_id",
    "outlet_type",
    "item_cat",
    CROSS_KEY,
)

NUMERIC_FEATURES = (
    *("item_weight", "visibility", "list_price"),
    *("outlet_age", "size_ord", "tier_ord", "type_ord", "is_grocery"),
    *PRICE_INTERACTIONS.columns,
    *PRICE_TRANSFORMS.columns,
    *MEAN_DEVIATIONS,
    *MEAN_RATIOS,
    *FREQUENCIES,
    *PRICE_SPREAD,
    *("price_pct_in_outlet", "price_bin"),
    *ITEM_PRICE_STATISTICS,
    *(f"{key}_te" for key in (*ENCODED_KEYS, CROSS_KEY)),
    *LABEL_STATISTICS,
)


@dataclass(frozen=True)
class FeatureSettings:
    """Settings that affect feature values.

    By default, label statistics include a train row's own label. This target leakage makes
    out-of-fold scores optimistic; `hold_out_labels` computes the statistics out of fold instead.
    Set `sketch_accuracy` to use approximate weight medians, price deciles and price ranks.
    """

    seed: int = DEFAULT_SEED
    smoothing: float = DEFAULT_SMOOTHING
    n_encoding_folds: int = 5
    hold_out_labels: bool = False
    sketch_accuracy: int | None = None

    @property
    def encoding_folds(self) -> Folds:
        return Folds("encoding_fold", self.n_encoding_folds, self.seed)


DEFAULT_FEATURES = FeatureSettings()


@dataclass(frozen=True)
class FittedPreparation:
    """A fitted pipeline that transforms raw listings into features.

    `rows` holds the listings it was fitted on, with all features added. `steps` apply the same
    transformations to any raw listings that have a `split` column.
    """

    rows: DataFrame
    steps: tuple[Step, ...]
    one_hot: OneHot
    mean_target: float | None


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read train and test rows, validate their columns and union them with a `split` column."""
    return union_splits(*read_tables(spark, data_dir, "train_rows", "test_rows"))


def select_step_output(step: Step, listings: DataFrame) -> DataFrame:
    """Apply a step and select only the row key and the step's output columns."""
    return step.apply(listings).selectExpr(*schema.ROW_KEY, *step.columns)


def fit_weights(
    listings: DataFrame, origin: str | None = None, accuracy: int | None = None
) -> Step:
    """Fit an imputer for missing weights: item median, then type median, then global median."""
    return imputation.fit_median_cascade(
        listings,
        "item_weight",
        WEIGHT_IMPUTATION_KEYS,
        origin=origin,
        accuracy=accuracy,
    )


def fit_visibility_imputer(listings: DataFrame, flag: str | None = None) -> Step:
    """Fit an imputer that replaces zero visibility with the item type's mean.

    Every listed product occupies some shelf space, so 0 indicates a missing value.
    """
    return imputation.fit_placeholder_mean(
        listings, "visibility", "item_type", flag=flag
    )


def fit_outlet_size_imputer(listings: DataFrame, origin: str | None = None) -> Step:
    """Fit an imputer for missing sizes: the outlet's first non-null size, then the default."""
    sizes_df = imputation.first_non_null_by_key(
        listings, "outlet_size", "outlet_id", FILE_ORDER
    )
    default = schema.DEFAULT_OUTLET_SIZE
    return imputation.fit_lookup_fill(
        sizes_df, "outlet_size", "outlet_id", default, origin=origin
    )


def fit_cleaning(listings: DataFrame) -> Step:
    """Fit a step that normalizes fat labels and imputes weight, visibility and outlet size."""
    fit_tasks = [
        lambda: fit_weights(listings),
        lambda: fit_visibility_imputer(listings),
        lambda: fit_outlet_size_imputer(listings),
    ]
    return Step.merge([FAT_LABELS, *run_concurrently(listings.sparkSession, fit_tasks)])


def fit_price_bins(listings: DataFrame, accuracy: int | None = None) -> Step:
    """Fit `price_bin`, the decile of the list price."""
    return fit_quantile_bins(listings, "list_price", "price_bin", 10, accuracy)


def fit_price_rank(listings: DataFrame, accuracy: int | None = None) -> Step:
    """Fit `price_pct_in_outlet`, the percentile rank of a price within its outlet, in (0, 1]."""
    if accuracy is None:
        return fit_percentile_rank(listings, *PRICE_RANK)
    return fit_sketched_percentile_rank(listings, *PRICE_RANK, accuracy)


def fit_preparation(
    listings: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURES,
    for_new_rows: bool = False,
) -> FittedPreparation:
    """Fit all imputers and statistics concurrently, each scanning only the columns it needs.

    Visibility and the fat label are the only cleaned columns that other statistics depend on, so
    no fit blocks on the weight medians and the cleaned listings need not be materialized.
    `for_new_rows` also builds the index used to rank prices not seen during fitting.
    """
    folds = settings.encoding_folds
    accuracy = settings.sketch_accuracy
    in_sample = (
        MEAN_DEVIATIONS
        | MEAN_RATIOS
        | FREQUENCIES
        | PRICE_SPREAD
        | ITEM_PRICE_STATISTICS
    )
    out_of_fold = LABEL_STATISTICS if settings.hold_out_labels else {}
    if not out_of_fold:
        in_sample |= LABEL_STATISTICS

    def fit_statistics() -> tuple[Step, Step]:
        visibility_imputer = fit_visibility_imputer(listings)
        return visibility_imputer, fit_group_features(
            visibility_imputer.apply(listings), in_sample
        )

    def fit_encodings() -> tuple[Step, TargetTotals]:
        key_step = Step.merge(
            [CODES, fit_price_bins(listings, accuracy), folds.assignment()]
        )
        keys = list(dict.fromkeys([*ENCODED_KEYS, *FLAG_COLUMNS]))
        keyed_df = apply_steps(listings, [FAT_LABELS, key_step])
        return key_step, TargetTotals.fit(keyed_df, keys, folds=folds, indexed=True)

    def fit_ranks() -> list[Step]:
        if accuracy is not None:
            return [fit_price_rank(listings, accuracy)]
        if for_new_rows:
            return fit_indexed_percentile_rank(listings, *PRICE_RANK)
        return fit_packed_percentile_rank(listings, *PRICE_RANK)

    (
        weight_imputer,
        (key_step, totals),
        rank_steps,
        (visibility_imputer, group_stats),
        size_imputer,
        label_stats,
    ) = run_concurrently(
        listings.sparkSession,
        [
            lambda: fit_weights(listings, accuracy=accuracy),
            fit_encodings,
            fit_ranks,
            fit_statistics,
            lambda: fit_outlet_size_imputer(listings),
            lambda: fit_group_features(
                folds.assignment().apply(listings), out_of_fold, folds
            ),
        ],
    )
    one_hot = OneHot({column: totals.lookups[column] for column in FLAG_COLUMNS})
    encodings = totals.encoding(settings.smoothing, [*ENCODED_KEYS, CROSS_KEY])
    steps = (
        Step.merge([FAT_LABELS, weight_imputer, visibility_imputer, size_imputer]),
        key_step,
        *rank_steps[:-1],
        Step.merge(
            [rank_steps[-1], group_stats, label_stats, encodings, one_hot.step()]
        ),
        Step.merge([PRICE_INTERACTIONS, PRICE_TRANSFORMS]),
    )
    return FittedPreparation(
        apply_steps(repartition_if_small(listings, "row_id"), steps),
        steps,
        one_hot,
        totals.prior,
    )


def with_held_out_labels(
    listings: DataFrame, fitted: FittedPreparation, folds: Folds
) -> DataFrame:
    """Apply the fitted steps and add out-of-fold label statistics as `held_out_<name>` columns."""
    features = {
        f"held_out_{name}": feature for name, feature in LABEL_STATISTICS.items()
    }
    label_stats = fit_group_features(
        folds.assignment().apply(listings), features, folds
    )
    return apply_steps(
        repartition_if_small(listings, "row_id"),
        [*fitted.steps, folds.assignment(), label_stats],
    )
