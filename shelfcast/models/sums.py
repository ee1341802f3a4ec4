"""Sums of small arrays over all rows of a table, such as the normal equations of a linear fit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.functions.sql import double_array
from shelfcast.models import kernels
from shelfcast.schema import to_ddl

_PARTIAL_SUMS_SCHEMA = to_ddl(
    {"key": "bigint", "line": "bigint", **dict.fromkeys(kernels.LANES, "double")}
)


def sum_over_rows(
    df: DataFrame, input_exprs: Sequence[str], kernel: kernels.Kernel, size: int
) -> dict[int, np.ndarray]:
    """Sum the kernel's output arrays of length `size` over all rows, for each key it emits.

    The kernel receives `input_exprs` as doubles. Each partition emits one partial sum per key,
    and a shuffle merges them, so neither task memory nor the result size grows with the data.
    """
    vectors_df = df.selectExpr(f"{double_array(input_exprs)} AS inputs")
    partials_df = vectors_df.mapInArrow(
        partial(kernels.sum_batches, kernel), _PARTIAL_SUMS_SCHEMA
    )
    totals = (
        partials_df.groupBy("key", "line").sum(*kernels.LANES).toArrow().to_pandas()
    )
    return {
        int(key): chunks.to_numpy().ravel()[:size]
        for key, chunks in totals.set_index(["key", "line"]).sort_index().groupby("key")
    }
