"""NumPy kernels that run inside Spark tasks, on one Arrow batch at a time.

A kernel maps a batch, as a 2D matrix, to arrays that can be summed across batches. This module
has no shelfcast imports, so that it can be serialised with each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Kernel = Callable[[np.ndarray], dict[int, np.ndarray]]

# Partial sums are split into fixed-width rows with these columns, which Spark sums column-wise.
LANES = tuple(f"lane_{lane}" for lane in range(16))
MAX_KEYS = 1_000


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a 2D matrix."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def sum_batches(
    kernel: Kernel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a kernel's results over one partition and yield them as (key, line, lanes) rows."""
    totals = {}
    for batch in filter(len, batches):
        for key, values in kernel(as_matrix(batch.column(0))).items():
            totals[key] = totals.get(key, 0.0) + values.ravel()
        if len(totals) > MAX_KEYS:
            raise ValueError(
                f"sums are kept for at most {MAX_KEYS} keys, such as folds"
            )
    for key, total in totals.items():
        chunks = np.pad(total, (0, -total.size % len(LANES))).reshape(-1, len(LANES))
        index_cols = [np.full(len(chunks), key), np.arange(len(chunks))]
        yield pa.record_batch([*index_cols, *chunks.T], names=["key", "line", *LANES])


def fold_products(
    origin: np.ndarray, level_counts: Sequence[int], batch: np.ndarray
) -> dict[int, np.ndarray]:
    """Compute each fold's Gram matrix of (1, target, numeric features, one-hot features).

    The batch columns are the fold, the target, the numeric features and the category indexes.
    `origin` is subtracted from the target and numeric features.
    """
    folds, numeric, indexes = np.split(batch, [1, 1 + len(origin)], axis=1)
    design = np.hstack(
        [np.ones_like(folds), numeric - origin, *_flags(indexes, level_counts)]
    )
    design_by_fold = {
        int(fold): design[folds[:, 0] == fold] for fold in np.unique(folds)
    }
    return {fold: matrix.T @ matrix for fold, matrix in design_by_fold.items()}


def linear_predictions(
    coefficients: np.ndarray, level_counts: Sequence[int], inputs: pa.ListArray
) -> pa.Array:
    """Predict each input row using the row of `coefficients` indexed by its first element.

    The other elements are the numeric features and the category indexes. NaN is returned as null.
    """
    batch = as_matrix(inputs)
    model_ids, numeric, indexes = np.split(
        batch, [1, batch.shape[1] - len(level_counts)], axis=1
    )
    design = np.hstack(
        [np.ones_like(model_ids), numeric, *_flags(indexes, level_counts)]
    )
    predictions = np.take_along_axis(
        design @ coefficients.T, model_ids.astype(int), axis=1
    )
    return pa.array(predictions[:, 0], from_pandas=True)


def all_linear_predictions(
    coefficients: np.ndarray, level_counts: Sequence[int], inputs: pa.ListArray
) -> pa.ListArray:
    """Like `linear_predictions`, but take no model index and return every model's prediction."""
    batch = as_matrix(inputs)
    numeric, indexes = np.split(batch, [batch.shape[1] - len(level_counts)], axis=1)
    design = np.hstack(
        [np.ones((len(batch), 1)), numeric, *_flags(indexes, level_counts)]
    )
    flat = pa.array((design @ coefficients.T).ravel(), from_pandas=True)
    return pa.ListArray.from_arrays(
        np.arange(0, len(flat) + 1, len(coefficients), np.int32), flat
    )


def error_products(errors: np.ndarray) -> dict[int, np.ndarray]:
    """Return the row count followed by the flattened Gram matrix of ensemble member errors."""
    return {0: np.append(len(errors), errors.T @ errors)}


def absolute_errors(candidates: pa.Table, error_table: pa.Table) -> pa.Table:
    """Return the row count and total absolute blended error for each candidate's `weights`."""
    ids, totals = candidates["candidate_id"], []
    if candidates and error_table:
        errors = as_matrix(error_table["errors"].combine_chunks())
        weight_matrix = as_matrix(candidates["weights"].combine_chunks())
        totals = [np.abs(errors @ weights).sum() for weights in weight_matrix]
    columns = [
        ids[: len(totals)],
        np.full(len(totals), len(error_table)),
        np.array(totals, float),
    ]
    return pa.table(columns, ["candidate_id", "n_rows", "total"])


def smoothed_errors(
    candidates: np.ndarray, width: float, errors: np.ndarray
) -> dict[int, np.ndarray]:
    """Return each candidate's row count, absolute loss, smoothed loss, gradient and Hessian.

    The derivatives are those of the smoothed loss, sqrt(r ** 2 + width ** 2) for a residual r.
    """
    sums = {}
    for i, residuals in enumerate(candidates @ errors.T):
        smoothed = np.sqrt(residuals**2 + width**2)
        gradient = (residuals / smoothed) @ errors
        hessian = (errors.T * ((width / smoothed) ** 2 / smoothed)) @ errors
        losses = [len(errors), np.abs(residuals).sum(), smoothed.sum()]
        sums[i] = np.concatenate([losses, gradient, hessian.ravel()])
    return sums


def _flags(indexes: np.ndarray, level_counts: Sequence[int]) -> list[np.ndarray]:
    return [
        indexes[:, [i]] == np.arange(1, count) for i, count in enumerate(level_counts)
    ]
