"""Simple in-memory reference implementations of the model jobs, built on the DuckDB queries."""

from functools import cache

import numpy as np
import pandas as pd

from shelfcast.plans import matrix_sql
from shelfcast.schema import IMPORTED_MODELS
from tests.support import expected_fold, run_sql

MODELS = list(IMPORTED_MODELS)


def fit_ridge(features, target, alpha):
    """Fit ridge regression by augmented least squares and return (intercept, *coefficients)."""
    features = np.asarray(features, dtype=float)
    target = np.asarray(target, dtype=float)
    n_features = features.shape[1]
    feature_means = features.mean(axis=0)
    augmented = np.vstack(
        [features - feature_means, np.sqrt(alpha) * np.eye(n_features)]
    )
    slopes = np.linalg.lstsq(
        augmented, np.append(target - target.mean(), np.zeros(n_features))
    )[0]
    return np.append(target.mean() - feature_means @ slopes, slopes)


def predict(coefficients, features):
    return coefficients[0] + np.asarray(features) @ coefficients[1:]


def to_feature_matrix(df):
    return np.stack(df["features"])


@cache
def matrix_rows(data_dir, statement=matrix_sql.MODEL_MATRIX):
    """Return the model matrix's labelled training rows and its test rows, indexed by row_id."""
    df = run_sql(data_dir, statement).to_pandas().set_index("row_id").sort_index()
    return df[df["target"].notna()], df[df["split"] == "test"]


def ridge_predictions(
    data_dir, alpha=5.0, n_folds=10, statement=matrix_sql.MODEL_MATRIX
):
    """Return cross-validated ridge predictions, indexed by (split, row_id)."""
    train, test = matrix_rows(data_dir, statement)
    train = train.assign(
        fold=[expected_fold(row_id, n_folds) for row_id in train.index],
        prediction=np.nan,
    )
    test_predictions = []
    for fold in sorted(set(train["fold"])):
        held_out = train["fold"] == fold
        fold_coefs = fit_ridge(
            to_feature_matrix(train[~held_out]), train["target"][~held_out], alpha
        )
        train.loc[held_out, "prediction"] = predict(
            fold_coefs, to_feature_matrix(train[held_out])
        )
        test_predictions.append(predict(fold_coefs, to_feature_matrix(test)))
    test = test.assign(prediction=np.mean(test_predictions, axis=0))
    return index_by_row_key(pd.concat([train, test]).reset_index())


@cache
def stacked_rows(data_dir):
    """Return complete OOF and test rows with `stack` predictions, indexed by (split, row_id)."""

    def read_complete_rows(table_name, columns):
        df = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
        return df[np.isfinite(df[columns]).all(axis=1)]

    targets = read_complete_rows("train_rows", ["target"])[["row_id", "target"]]
    oof = (
        read_complete_rows("imported_oof", MODELS)
        .merge(targets)
        .assign(split="train", stack=np.nan)
    )
    for fold in set(oof["fold"]):
        held_out = oof["fold"] == fold
        fold_coefs = fit_ridge(oof[~held_out][MODELS], oof["target"][~held_out], 1.0)
        oof.loc[held_out, "stack"] = predict(fold_coefs, oof[held_out][MODELS])
    test = read_complete_rows("imported_test", MODELS)
    final_coefs = fit_ridge(oof[MODELS], oof["target"], 1.0)
    test = test.assign(split="test", stack=predict(final_coefs, test[MODELS]))
    return index_by_row_key(pd.concat([oof, test]))


def min_blend_mae(errors):
    """Compute the exact minimum MAE of any blend, using the simplex method on the dual problem.

    The dual maximises t subject to t <= mean(u * errors[:, j]) for every model j, with each u in
    [-1, 1]. Each u starts at the sign of its row's mean error, and one is updated per pivot.
    """
    n_rows, n_models = errors.shape
    constraints = np.hstack(
        [-errors.T / n_rows, np.eye(n_models), np.ones((n_models, 1))]
    )
    lower = np.concatenate([-np.ones(n_rows), np.zeros(n_models), [-np.inf]])
    upper = np.concatenate([np.ones(n_rows), np.full(n_models + 1, np.inf)])
    signs = np.where(errors.mean(axis=1) > 0, 1.0, -1.0)
    t_bounds = signs @ errors / n_rows
    solution = np.concatenate([signs, t_bounds - t_bounds.min(), [t_bounds.min()]])
    basis = [
        len(solution) - 1,
        *(n_rows + j for j in range(n_models) if j != t_bounds.argmin()),
    ]
    while True:
        basis_inverse = np.linalg.inv(constraints[:, basis])
        direction = np.where(np.isclose(solution, upper), -1.0, 1.0)
        gain = -(basis_inverse[0] @ constraints) * direction
        gain[basis] = 0
        entering = gain.argmax()
        if gain[entering] < 1e-14:
            return solution[-1]
        delta = -basis_inverse @ constraints[:, entering] * direction[entering]
        slack = np.where(delta > 0, upper[basis], lower[basis]) - solution[basis]
        ratios = np.divide(
            slack, delta, out=np.full(n_models, np.inf), where=abs(delta) > 1e-11
        )
        step = min(ratios.min(), upper[entering] - lower[entering])
        solution[basis] += step * delta
        solution[entering] += step * direction[entering]
        if step == ratios.min():
            basis[ratios.argmin()] = entering


def index_by_row_key(df):
    """Return a Spark or pandas DataFrame as a pandas DataFrame indexed and sorted by row key."""
    df = df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()
    key_columns = [name for name in ("split", "row_id") if name in df]
    return df.set_index(key_columns, verify_integrity=True).sort_index()


def assert_close(actual, expected, tolerance=1e-7):
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=tolerance)


def mean_absolute_error(df, prediction_col="prediction"):
    return (df["target"] - df[prediction_col]).abs().mean()


def median_baseline_mae(df):
    return (df["target"] - df["target"].median()).abs().mean()


def rank_correlation(left, right):
    return left.rank().corr(right.rank())
