"""Ridge regression that fits any number of folds and penalties in a single pass over the data.

The Gram matrix of the features and target is computed per fold. Any combination of folds and
penalty then needs only a small linear solve, whereas each MLlib fit would rescan the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from shelfcast.functions.categorical import translate
from shelfcast.functions.sql import array, double_array, literal
from shelfcast.models import kernels
from shelfcast.models.sums import sum_over_rows
from shelfcast.models.training import Design, TrainingData
from shelfcast.operators.step import Step, apply_steps

# The intercept followed by one coefficient per feature; None if there were no training rows.
Coefficients = tuple[float, ...] | None

# The Gram matrix is quadratic in the feature count. MLlib's normal solver has the same limit.
MAX_FEATURES = 4096
# A longer dot product generates more code than the JVM will JIT-compile, making NumPy faster.
_MAX_SQL_TERMS = 30


@dataclass(frozen=True)
class LinearModel:
    """A linear model over a design. Rows of a fold in `by_fold` use that fold's coefficients."""

    design: Design
    coefficients: Coefficients
    by_fold: Mapping[int, Coefficients] = field(default_factory=dict)

    def steps(self, output_col: str = "prediction") -> list[Step]:
        """Return the prediction as plain SQL steps, which can be saved or applied to a stream."""
        coefs_expr = _array_literal(self.coefficients)
        if self.by_fold:
            cases = (
                f"WHEN {fold} THEN {_array_literal(coefs)}"
                for fold, coefs in self.by_fold.items()
            )
            coefs_expr = f"CASE fold {' '.join(cases)} ELSE {coefs_expr} END"

        terms = [f"get({output_col}, 0)"]
        terms += [
            f"get({output_col}, {i}) * {x}"
            for i, x in enumerate(self.design.numeric, 1)
        ]
        offset = len(self.design.numeric)
        for index_col, n_levels in self.design.categorical.items():
            terms.append(
                f"IF({index_col} > 0, get({output_col}, {offset} + {index_col}), 0D)"
            )
            offset += max(n_levels - 1, 0)
        return [Step({output_col: coefs_expr}), Step({output_col: " + ".join(terms)})]

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        if len(self.design.columns) <= _MAX_SQL_TERMS:
            return apply_steps(df, self.steps(output_col))
        nan_coefs = [np.nan] * (1 + self.design.n_features)
        coefs = np.array(
            [c or nan_coefs for c in (self.coefficients, *self.by_fold.values())]
        )
        level_counts = list(self.design.categorical.values())

        @arrow_udf("double")
        def linear_prediction(inputs: pa.Array) -> pa.Array:
            return kernels.linear_predictions(coefs, level_counts, inputs)

        model_ids = {fold: i for i, fold in enumerate(self.by_fold, 1)}
        model_id_expr = (
            translate("fold", model_ids, otherwise="0") if model_ids else "0"
        )
        inputs = expr(double_array([model_id_expr, *self.design.columns]))
        return df.withColumn(output_col, linear_prediction(inputs))

    def summary(self) -> dict[str, Any]:
        return {}


def predict_with_each(
    models: Sequence[LinearModel], df: DataFrame, output_col: str
) -> DataFrame:
    """Add an array column with one prediction per model. The models must share a design."""
    design = models[0].design
    nan_coefs = [np.nan] * (1 + design.n_features)
    coefs = np.array([model.coefficients or nan_coefs for model in models])
    level_counts = list(design.categorical.values())

    @arrow_udf("array<double>")
    def linear_predictions(inputs: pa.Array) -> pa.Array:
        return kernels.all_linear_predictions(coefs, level_counts, inputs)

    return df.withColumn(
        output_col, linear_predictions(expr(double_array(design.columns)))
    )


@dataclass(frozen=True)
class Ridge:
    """Least squares with an L2 penalty of `alpha` times the sum of squared coefficients.

    Features are not scaled, the intercept is not penalised, and the penalty is not divided by the
    number of rows.
    """

    alpha: float = 5.0

    def fit(self, data: TrainingData, held_out: int | None = None) -> LinearModel:
        return LinearModel(
            data.design,
            data.derived(_compute_fold_products).solve(self.alpha, held_out),
        )

    def fit_folds(self, data: TrainingData) -> LinearModel:
        """Fit a model for out-of-fold prediction. Rows without a fold use the mean coefficients."""
        by_fold = {fold: self.fit(data, fold).coefficients for fold in self.folds(data)}
        fitted = [coefficients for coefficients in by_fold.values() if coefficients]
        mean_coefs = tuple(np.mean(fitted, axis=0).tolist()) if fitted else None
        return LinearModel(data.design, mean_coefs, by_fold)

    def folds(self, data: TrainingData) -> list[int]:
        return sorted(data.derived(_compute_fold_products).by_fold)

    def settings(self) -> dict[str, Any]:
        return {"learner": "ridge", "alpha": self.alpha}


@dataclass(frozen=True)
class _FoldProducts:
    """Per-fold Gram matrices of (1, target, features), computed after subtracting `origin`."""

    origin: np.ndarray
    by_fold: Mapping[int, np.ndarray]

    def solve(self, alpha: float, held_out: int | None) -> Coefficients:
        train_grams = [gram for fold, gram in self.by_fold.items() if fold != held_out]
        if not train_grams:
            return None
        gram = sum(train_grams)
        n_rows, sums = gram[0, 0], gram[0, 1:]
        scatter = gram[1:, 1:] - np.outer(sums, sums) / n_rows
        system = scatter[1:, 1:] + alpha * np.eye(len(scatter) - 1)
        # Precondition to a unit diagonal, as feature scales differ by many orders of magnitude.
        diagonal = system.diagonal()
        scale = np.sqrt(np.where(diagonal > 0, diagonal, 1.0))
        scaled_slopes = np.linalg.lstsq(
            system / np.outer(scale, scale), scatter[0, 1:] / scale
        )[0]
        slopes = scaled_slopes / scale
        means = self.origin + sums / n_rows
        return (float(means[0] - means[1:] @ slopes), *slopes.tolist())


def _compute_fold_products(data: TrainingData) -> _FoldProducts:
    """Compute the per-fold Gram matrices.

    Shifting by an arbitrary row keeps centring numerically stable for features far from zero.
    """
    design = data.design
    if design.n_features > MAX_FEATURES:
        raise ValueError(
            f"ridge takes at most {MAX_FEATURES} features, not {design.n_features}"
        )
    numeric_cols = ["target", *design.numeric]
    first_row = data.labelled.selectExpr(*numeric_cols).first()
    origin = np.array(first_row or [0.0] * len(numeric_cols), dtype=float)

    width = design.n_features + 2
    kernel = partial(kernels.fold_products, origin, list(design.categorical.values()))
    input_exprs = ["coalesce(fold, -1)", *numeric_cols, *design.categorical]
    sums = sum_over_rows(data.labelled, input_exprs, kernel, width * width)
    by_fold = {fold: flat.reshape(width, width) for fold, flat in sums.items()}
    return _FoldProducts(np.pad(origin, (0, width - 1 - len(origin))), by_fold)


def _array_literal(coefficients: Coefficients) -> str:
    return (
        array(map(literal, coefficients))
        if coefficients
        else "CAST(NULL AS ARRAY<DOUBLE>)"
    )
