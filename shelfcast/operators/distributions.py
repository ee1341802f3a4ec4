"""Summary statistics for histograms, box plots, scatter plots and correlation heat maps."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from shelfcast.functions.numeric import bin_index
from shelfcast.functions.sql import (
    to_select_exprs,
    all_not_null,
    explode_records,
    double_array,
    literal,
)
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.quantiles import MEDIAN, QUARTILES, quantiles
from shelfcast.operators.step import Step
from shelfcast.session import run_concurrently

# Tukey's fences: values more than 1.5 interquartile ranges below q1 or above q3 are outliers.
LOW_FENCE = "q1 - 1.5D * (q3 - q1)"
HIGH_FENCE = "q3 + 1.5D * (q3 - q1)"


def histogram(
    rows: DataFrame, column: str, n_bins: int = 40, accuracy: int | None = None
) -> DataFrame:
    """Return row counts in equal-width bins over the column's range, with its mean and median.

    Bins are left-closed, and the last also includes the maximum. Empty bins are included. A
    constant column gets a range of width 1, and an empty or all-null column yields no rows.
    """
    non_null_df = rows.filter(all_not_null([column]))
    (low, high), median_row = run_concurrently(
        rows.sparkSession,
        [
            lambda: value_range(non_null_df, column),
            lambda: quantiles(
                non_null_df, column, {"median": MEDIAN}, accuracy=accuracy
            ).first(),
        ],
    )
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5
    edges = [low + i * ((high - low) / n_bins) for i in range(n_bins)] + [high]

    binned_df = non_null_df.selectExpr(
        column, f"{bin_index(column, edges[1:-1], right_closed=False)} AS _bin"
    )
    count_exprs = {f"_in_{i}": f"count_if(_bin = {i})" for i in range(n_bins)}
    bins = [
        {
            "bin_no": str(i),
            "bin_low": literal(lower),
            "bin_high": literal(upper),
            "n_rows": f"_in_{i}",
        }
        for i, (lower, upper) in enumerate(pairwise(edges))
    ]
    stats = {
        f"{column}_mean": "_mean",
        f"{column}_median": literal(median_row and median_row["median"]),
    }
    counts_df = aggregate(binned_df, [], {**count_exprs, "_mean": f"avg({column})"})
    return counts_df.filter("_mean IS NOT NULL").selectExpr(
        explode_records(bins), *to_select_exprs(stats)
    )


def value_range(rows: DataFrame, column: str) -> tuple[float | None, float | None]:
    """Return the column's minimum and maximum."""
    return tuple(
        rows.selectExpr(f"double(min({column}))", f"double(max({column}))").first()
    )


def fit_quartiles(
    rows: DataFrame, column: str, by: Sequence[str] = (), accuracy: int | None = None
) -> Step:
    """Fit a step that adds the group's `q1`, `median` and `q3` to each row."""
    quartiles_df = quantiles(rows, column, QUARTILES, by, accuracy)
    if not by:
        values = quartiles_df.first() or [None] * len(QUARTILES)
        return Step(dict(zip(QUARTILES, map(literal, values), strict=True)))
    lookup = Lookup.of(
        quartiles_df.selectExpr(*by, *(f"{name} AS _{name}" for name in QUARTILES)), by
    )
    return Step({name: f"_{name}" for name in QUARTILES}, (lookup,))


def box_summary(
    rows: DataFrame, column: str, by: Sequence[str] = (), accuracy: int | None = None
) -> DataFrame:
    """Return `n_rows`, quartiles, whiskers and `n_outliers` for each group with non-null values.

    A whisker ends at the furthest value within its fence, but never inside the box. If `accuracy`
    is set, the quartiles are approximate and the other statistics are computed exactly from them.
    """
    non_null_df = rows.filter(all_not_null([*by, column])).select(*by, column)
    agg_exprs = {
        "n_rows": "count(*)",
        **{name: f"max({name})" for name in QUARTILES},
        "whisker_low": f"least(min(IF({column} >= {LOW_FENCE}, {column}, NULL)), max(q1))",
        "whisker_high": f"greatest(max(IF({column} <= {HIGH_FENCE}, {column}, NULL)), max(q3))",
        "n_outliers": f"count_if({column} < {LOW_FENCE} OR {column} > {HIGH_FENCE})",
    }
    with_quartiles_df = fit_quartiles(non_null_df, column, by, accuracy).apply(
        non_null_df
    )
    return aggregate(with_quartiles_df, by, agg_exprs).filter("n_rows > 0")


def mark_outliers(
    rows: DataFrame, column: str, quartiles: Step, output_col: str
) -> DataFrame:
    """Add a column labelling values outside the fitted fences as 'low' or 'high', else null."""
    label_expr = (
        f"IF({column} < {LOW_FENCE}, 'low', IF({column} > {HIGH_FENCE}, 'high', NULL))"
    )
    return quartiles.apply(rows).selectExpr(
        *rows.columns, f"{label_expr} AS {output_col}"
    )


def scatter_points(rows: DataFrame, x: str, y: str) -> DataFrame:
    """Return the rows where x and y are non-null, adding `shade`: y min-max scaled to [0, 1]."""
    points_df = rows.filter(all_not_null([x, y]))
    low, high = map(literal, value_range(points_df, y))
    return points_df.selectExpr(
        "*", f"coalesce(try_divide({y} - {low}, {high} - {low}), 0D) AS shade"
    )


def residuals(
    rows: DataFrame, prediction: str = "prediction", target: str = "target"
) -> DataFrame:
    """Add `residual` (target minus prediction) and the target's range for the identity line."""
    low, high = map(literal, value_range(rows, target))
    exprs = {
        "residual": f"{target} - {prediction}",
        f"{target}_min": low,
        f"{target}_max": high,
    }
    return Step(exprs).apply(rows)


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair over pairwise-complete rows.

    The result is null if either column is constant on those rows. One aggregation computes the
    moments per null pattern, then each pair pools the patterns where both columns are non-null.
    """
    window = "OVER (PARTITION BY feature_a, feature_b)"
    shifts = {
        f"{side}_shift": f"{side}.mean - try_divide(sum(n * {side}.mean) {window}, sum(n) {window})"
        for side in "ab"
    }
    norms = (
        f"sqrt(sum(n * ({side}.variance + {side}_shift * {side}_shift)))"
        for side in "ab"
    )
    pearson = (
        f"try_divide(sum(n * (covariance + a_shift * b_shift)), {' * '.join(norms)})"
    )
    pair_filter = "FILTER (WHERE n > 0)"
    both_vary = " AND ".join(
        f"min({side}.low) {pair_filter} < max({side}.high) {pair_filter}"
        for side in "ab"
    )
    pooled_df = aggregate(
        _pair_moments(rows, columns).selectExpr("*", *to_select_exprs(shifts)),
        ["feature_a", "feature_b", "on_diagonal"],
        {"n_rows": "coalesce(sum(n), 0)", "r": f"IF({both_vary}, {pearson}, NULL)"},
    )
    swapped_pair = "struct(feature_b AS feature_a, feature_a AS feature_b)"
    return pooled_df.selectExpr(
        f"inline(array_distinct(array(struct(feature_a, feature_b), {swapped_pair})))",
        "n_rows",
        "IF(abs(r) > 1 OR on_diagonal, sign(r), r) AS correlation",
    )


def _pair_moments(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the moments `a` and `b` and the `covariance` for each null pattern and column pair.

    `n` is the pattern's row count if both columns are non-null in it, and null otherwise.
    """
    # An all-null row ensures that every pair has a pattern, even if the input is empty.
    null_row_df = rows.sparkSession.range(1).selectExpr(
        *to_select_exprs(dict.fromkeys(columns, literal(None)))
    )
    moments = ", ".join(
        f"struct(avg({x}) AS mean, covar_pop({x}, {x}) AS variance, min({x}) AS low, "
        f"max({x}) AS high, {literal(x)} AS name)"
        for x in columns
    )
    covariances = ", ".join(
        double_array(f"covar_pop({x}, {y})" for y in columns[:count])
        for count, x in enumerate(columns, 1)
    )
    patterns_df = aggregate(
        rows.select(*columns).union(null_row_df),
        [f"{x} IS NULL" for x in columns],
        {
            "n_rows": "count(*)",
            "moments": f"array({moments})",
            "triangle": f"array({covariances})",
        },
    )
    return (
        patterns_df.selectExpr(
            "n_rows", "triangle", "moments", "posexplode(moments) AS (i, a)"
        )
        .selectExpr("*", "posexplode(slice(moments, 1, i + 1)) AS (j, b)")
        .selectExpr(
            "a.name AS feature_a",
            "b.name AS feature_b",
            "i = j AS on_diagonal",
            "a",
            "b",
            "triangle[i][j] AS covariance",
            "IF(a.low IS NULL OR b.low IS NULL, NULL, n_rows) AS n",
        )
    )
