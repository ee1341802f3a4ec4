"""Jobs that give the tables behind the six diagnostic figures. Drawing is left to the reader."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import literal
from shelfcast.operators import distributions
from shelfcast.operators.frames import repartition_if_small
from shelfcast.operators.group_features import fit_group_features
from shelfcast.operators.one_hot import index_levels
from shelfcast.operators.quantiles import DEFAULT_ACCURACY
from shelfcast.operators.splits import IS_TRAIN
from shelfcast.operators.step import Step, apply_steps
from shelfcast.plans import preparation
from shelfcast.plans.ensembles import ensemble_comparison
from shelfcast.plans.imported import build_manual_blend_expr, read_oof_predictions
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import read_table
from shelfcast.storage.folders import Folder
from shelfcast.storage.scratch import checkpoint

CORRELATED_COLUMNS = (
    "item_weight",
    "visibility",
    "list_price",
    "outlet_age",
    "price_x_type",
    "price_squared",
    "price_log",
    "outlet_y_mean",
    "item_y_mean",
    "target",
)
# Each diagnostic table's figure number, and the column whose sum goes into the manifest.
FIGURE_TABLES = {
    "target_histogram": (1, "n_rows"),
    "target_box": (1, "median"),
    "feature_correlations": (2, "correlation"),
    "price_target_points": (3, "target"),
    "target_box_by_outlet_type": (4, "median"),
    "ensemble_comparison": (5, "mae"),
    "blend_residuals": (6, "prediction"),
}


def target_histogram(spark: SparkSession, data_dir: str, n_bins: int = 40) -> DataFrame:
    """The target counted in equal-width bins, with its exact mean and median."""
    return distributions.histogram(
        read_table(spark, data_dir, "train_rows"), "target", n_bins
    )


def target_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target's exact quartiles, whiskers and number of outliers."""
    return distributions.box_summary(
        read_table(spark, data_dir, "train_rows"), "target"
    )


def target_box_by_outlet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """`target_box` per outlet type; `place` orders the types by name, from 1."""
    train = read_table(spark, data_dir, "train_rows")
    boxes = distributions.box_summary(train, "target", ["outlet_type"])
    levels = boxes.selectExpr(
        "'outlet_type' AS column_name", "outlet_type AS level", "*"
    )
    return index_levels(levels).selectExpr(
        "outlet_type", "level_index + 1 AS place", *boxes.columns[1:]
    )


def approx_target_box_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """`target_box` per outlet, from sketched quartiles."""
    train = read_table(spark, data_dir, "train_rows")
    return distributions.box_summary(train, "target", ["outlet_id"], DEFAULT_ACCURACY)


def target_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train rows whose target is an outlier overall or within their outlet type."""
    train = read_table(spark, data_dir, "train_rows").select(
        "row_id", "outlet_type", "target"
    )
    fit = partial(distributions.fit_quartiles, train, "target")
    overall, by_type = run_concurrently(spark, [fit, partial(fit, ["outlet_type"])])
    marked = distributions.mark_outliers(train, "target", overall, "overall_side")
    marked = distributions.mark_outliers(marked, "target", by_type, "type_side")
    return marked.filter("overall_side IS NOT NULL OR type_side IS NOT NULL")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's correlation between nine key features and the target, on cleaned train rows."""
    listings = preparation.read_listings(spark, data_dir)
    train = listings.filter(IS_TRAIN)
    label_means = {
        name: feature
        for name, feature in preparation.LABEL_STATISTICS.items()
        if name in CORRELATED_COLUMNS
    }
    fitted = run_concurrently(
        spark,
        [
            lambda: preparation.fit_weights(listings),
            lambda: preparation.fit_visibility_imputer(listings),
            lambda: fit_group_features(train, label_means),
        ],
    )
    derived = Step.merge([preparation.PRICE_INTERACTIONS, preparation.PRICE_TRANSFORMS])
    steps = [Step.merge(fitted), preparation.CODES, derived]
    features = apply_steps(repartition_if_small(train, "row_id"), steps)
    return distributions.correlations(features, CORRELATED_COLUMNS)


def price_target_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train row's price and target, with the target as a `shade` from 0 to 1."""
    train = read_table(spark, data_dir, "train_rows").select(
        "row_id", "list_price", "target"
    )
    return distributions.scatter_points(train, "list_price", "target")


def blend_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored row's target, manual blend and residual, with the range of the targets."""
    blend = f"{build_manual_blend_expr(spark, data_dir)} AS prediction"
    blended = read_oof_predictions(spark, data_dir).selectExpr(
        "row_id", "target", blend
    )
    return distributions.residuals(checkpoint(blended))


def write_figure_tables(
    data_dir: str, folder: Folder, replacements: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Store the seven diagnostic tables as one version and return a manifest, as read back.

    `replacements` supplies tables that are not to be built by the job of the same name.
    """
    spark = folder.spark
    jobs = (
        target_histogram,
        target_box,
        feature_correlations,
        price_target_points,
        target_box_by_outlet_type,
        ensemble_comparison,
        blend_residuals,
    )
    builders = {job.__name__: partial(job, spark, data_dir) for job in jobs} | dict(
        replacements
    )

    def write(name: str, run: Folder) -> DataFrame:
        figure, summed = FIGURE_TABLES[name]
        table, path = builders[name](), (run / name).path
        table.write.parquet(path)
        stored = spark.read.schema(table.schema).parquet(path)
        return stored.selectExpr(
            f"{literal(name)} AS table_name",
            f"{figure} AS figure",
            "count(*) AS n_rows",
            f"CAST(sum({summed}) AS DOUBLE) AS total",
        )

    with folder.new_version() as run:
        entries = run_concurrently(
            spark, [partial(write, name, run) for name in builders]
        )
    return reduce(DataFrame.union, entries)


def write_diagnostic_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the data of all six figures under `figures`; one manifest row per table."""
    out = Folder.for_job(spark, out_dir, "write_diagnostic_tables")
    return write_figure_tables(data_dir, out / "figures", {})
