"""Model ensembling: prediction matrix reshaping, ridge stacking, averaging and blending."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfcast.functions.numeric import arithmetic_mean
from shelfcast.functions.sql import explode_records, literal
from shelfcast.models.blending import Blend, optimise_blend
from shelfcast.models.ridge import LinearModel, Ridge
from shelfcast.models.training import Design, TrainingData
from shelfcast.models.validation import ROW_COLUMNS
from shelfcast.operators.frames import aggregate
from shelfcast.operators.step import Step

STACK = "stack"
AVERAGE = "average"
BLEND = "blend"
STACK_ALPHA = 1.0


def to_wide(predictions: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Pivot (model_name, prediction) rows into one prediction column per model."""
    pivot_aggs = {
        name: f"max(IF(model_name = {literal(name)}, prediction, NULL))"
        for name in model_names
    }
    return aggregate(predictions, ROW_COLUMNS, pivot_aggs)


def to_long(wide_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Unpivot the model columns into (model_name, prediction) rows. The inverse of `to_wide`."""
    unpivot_expr = explode_records(
        {"model_name": literal(name), "prediction": name} for name in model_names
    )
    return wide_df.selectExpr(*ROW_COLUMNS, unpivot_expr).select(
        "model_name", *ROW_COLUMNS, "prediction"
    )


def fit_stack(
    oof_predictions: DataFrame, model_names: Sequence[str], alpha: float = STACK_ALPHA
) -> LinearModel:
    """Fit a ridge meta-model on the base models' out-of-fold predictions.

    Rows assigned to a fold are predicted by a fit on the other folds; the rest by a fit on all data.
    """
    data = TrainingData(oof_predictions, Design(tuple(model_names)))
    ridge = Ridge(alpha)
    return replace(ridge.fit(data), by_fold=ridge.fit_folds(data).by_fold)


@dataclass(frozen=True)
class Ensemble:
    """A fitted stacking model and the optimal blend of it with the base models."""

    stack: LinearModel
    blend: Blend

    @classmethod
    def fit(cls, oof_predictions: DataFrame, model_names: Sequence[str]) -> Ensemble:
        """Fit the stack and blend. Materialize `oof_predictions` first, as it is read repeatedly."""
        stack = fit_stack(oof_predictions, model_names)
        stacked = stack.predict(oof_predictions, STACK)
        # With a single fold the stack has no out-of-fold predictions to fit blend weights on.
        blend_input = stacked if len(stack.by_fold) > 1 else stacked.filter("false")
        return cls(stack, optimise_blend(blend_input, [*model_names, STACK]))

    def predict(self, wide_df: DataFrame) -> DataFrame:
        """Add the `stack`, `average` and `blend` columns; the last two include the stack."""
        ensemble_exprs = {
            AVERAGE: arithmetic_mean(list(self.blend.weights)),
            BLEND: self.blend.expression(),
        }
        return Step(ensemble_exprs).apply(self.stack.predict(wide_df, STACK))
