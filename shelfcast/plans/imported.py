"""Load predictions from externally trained models and align them for ensembling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import all_not_null
from shelfcast.models.blending import given_blend
from shelfcast.operators.splits import union_splits
from shelfcast.schema import IMPORTED_MODELS
from shelfcast.sources.tables import read_table, read_tables
from shelfcast.storage.scratch import checkpoint

IS_COMPLETE = all_not_null(IMPORTED_MODELS)


def join_targets(
    predictions: DataFrame, train: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join out-of-fold predictions to targets, dropping rows missing a target or any prediction."""
    targets = train.filter("target IS NOT NULL").selectExpr(
        "row_id", "target", *extra_columns
    )
    return predictions.filter(IS_COMPLETE).join(targets, "row_id")


def read_oof_predictions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read complete out-of-fold predictions with the target and `extra_columns` from train."""
    predictions, train = read_tables(spark, data_dir, "imported_oof", "train_rows")
    return join_targets(predictions, train, *extra_columns)


def materialize_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the result of `read_oof_predictions` so multi-pass jobs run the join once."""
    return checkpoint(read_oof_predictions(spark, data_dir))


def union_test_predictions(oof_predictions: DataFrame, data_dir: str) -> DataFrame:
    """Union out-of-fold rows (split 'train') with complete test predictions (split 'test')."""
    test = read_table(oof_predictions.sparkSession, data_dir, "imported_test")
    return union_splits(oof_predictions, test.filter(IS_COMPLETE))


def build_manual_blend_expr(spark: SparkSession, data_dir: str) -> str:
    """Build the SQL blend expression from the analyst-defined weights in `manual_weights`."""
    return given_blend(read_table(spark, data_dir, "manual_weights"), IMPORTED_MODELS)


def blend_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the test predictions using the manual weights and return (row_id, base)."""
    test = read_table(spark, data_dir, "imported_test")
    return test.selectExpr(
        "row_id", f"{build_manual_blend_expr(spark, data_dir)} AS base"
    )
