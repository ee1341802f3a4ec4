"""The numeric feature matrix that every model trains on."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.folds import DEFAULT_SEED
from shelfcast.models.training import Design, TrainingData
from shelfcast.operators.frames import create_small_df, repartition_if_small
from shelfcast.operators.imputation import fill_constants
from shelfcast.operators.splits import Folds
from shelfcast.operators.step import Step, apply_steps, apply_steps_materialized
from shelfcast.plans.preparation import (
    DEFAULT_FEATURES,
    NUMERIC_FEATURES,
    FeatureSettings,
    FittedPreparation,
    fit_preparation,
    read_listings,
)
from shelfcast.schema import ROW_KEY
from shelfcast.storage.folders import Folder
from shelfcast.storage.scratch import checkpoint

MODEL_FOLDS = 10
TUNING_FOLDS = 5
# Features on the target's scale, for which the mean target is a better fill value than 0.
TARGET_SCALE_FEATURES = (
    "outlet_y_mean",
    "outlet_y_median",
    "type_y_mean",
    "item_y_mean",
)


@dataclass(frozen=True)
class ModelMatrix:
    """Compact feature matrix: nullable numeric columns and a level index per categorical column.
    Imputation and one-hot expansion are applied on read, so their results are never stored.
    """

    features: DataFrame
    design: Design
    mean_target: float | None

    @classmethod
    def of(cls, preparation: FittedPreparation) -> ModelMatrix:
        design = Design(NUMERIC_FEATURES, preparation.one_hot.level_counts)
        features = preparation.rows.selectExpr(*ROW_KEY, "target", *design.columns)
        return cls(features, design, preparation.mean_target)

    @classmethod
    def build(cls, spark: SparkSession, data_dir: str) -> ModelMatrix:
        """Build the matrix from the listings in `data_dir`, for reuse across multiple passes."""
        listings = read_listings(spark, data_dir)
        return cls.for_passes(fit_preparation(listings), listings)

    @classmethod
    def build_labelled(cls, spark: SparkSession, data_dir: str) -> ModelMatrix:
        """Build the matrix for labelled rows only. Statistics are still fitted on all rows."""
        listings = read_listings(spark, data_dir)
        return cls.for_passes(
            fit_preparation(listings), listings.filter("target IS NOT NULL")
        )

    @classmethod
    def for_passes(
        cls, preparation: FittedPreparation, listings: DataFrame
    ) -> ModelMatrix:
        """Build a matrix from `listings`, materializing just enough to avoid a shuffle per pass."""
        matrix = cls.of(preparation)
        df = repartition_if_small(listings, "row_id")
        columns = matrix.features.columns
        return replace(
            matrix, features=apply_steps_materialized(df, preparation.steps, columns)
        )

    @classmethod
    def read_or_build(
        cls, folder: Folder, data_dir: str, settings: FeatureSettings = DEFAULT_FEATURES
    ) -> ModelMatrix:
        """Load the matrix from `folder`, reading `data_dir` only if no earlier run completed it."""
        return cls.read_or_fit(
            folder,
            lambda: fit_preparation(read_listings(folder.spark, data_dir), settings),
        )

    @classmethod
    def read_or_fit(
        cls, folder: Folder, prepare: Callable[[], FittedPreparation]
    ) -> ModelMatrix:
        table = folder / "features"
        layout = folder / "layout"
        if not layout.is_written():
            matrix = cls.of(prepare())
            saved_matrix = replace(matrix, features=table.write(matrix.features))
            layout.write_record(
                {"levels": matrix.design.categorical, "mean": matrix.mean_target}
            )
            return saved_matrix
        metadata = layout.read_record()
        return cls(
            table.read(), Design(NUMERIC_FEATURES, metadata["levels"]), metadata["mean"]
        )

    def checkpointed(self) -> ModelMatrix:
        return replace(self, features=checkpoint(self.features))

    def gap_filling(self) -> Step:
        """Return a step that imputes nulls in every numeric feature."""
        fill_values = dict.fromkeys(self.design.numeric, 0.0)
        fill_values.update(
            dict.fromkeys(TARGET_SCALE_FEATURES, self.mean_target or 0.0)
        )
        return fill_constants(fill_values)

    def dense(self) -> DataFrame:
        """Assemble a dense `features` array per row: numeric features, then one-hot flags."""
        features_expr = f"{self.design.dense_features} AS features"
        return (
            self.gap_filling()
            .apply(self.features)
            .selectExpr(*ROW_KEY, "target", features_expr)
        )

    def in_folds(
        self, n_folds: int = MODEL_FOLDS, seed: int = DEFAULT_SEED
    ) -> TrainingData:
        steps = [self.gap_filling(), Folds("fold", n_folds, seed).assignment()]
        return TrainingData(apply_steps(self.features, steps), self.design)


def model_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each row's features as a dense array with no nulls, and write `feature_names`.

    Missing target means and medians are imputed with the mean train target, other nulls with 0.
    """
    preparation = fit_preparation(read_listings(spark, data_dir))
    columns = {"feature_index": "int", "feature_name": "string"}
    numeric = create_small_df(spark, enumerate(NUMERIC_FEATURES), columns)
    flags = preparation.one_hot.flag_table()
    names = numeric.union(
        flags.selectExpr(f"flag_number + {len(NUMERIC_FEATURES)}", "flag_name")
    )
    out = Folder.for_job(spark, out_dir, "model_matrix")
    (out / "feature_names").write(
        names.coalesce(1).sortWithinPartitions("feature_index")
    )
    return ModelMatrix.of(preparation).dense()
