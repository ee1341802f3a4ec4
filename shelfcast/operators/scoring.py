"""Regression metrics for prediction columns, and model ranking by error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.errors import error_metrics
from shelfcast.functions.sql import explode_records, literal
from shelfcast.operators.frames import aggregate

# Round errors before comparing, so floating-point summation order cannot break ties between models.
ROUNDED_MAE = "round(mae, 9)"


def regression_scores(
    df: DataFrame,
    prediction_col: str = "prediction",
    group_by: Sequence[str] = (),
    target_col: str = "target",
) -> DataFrame:
    """Compute `n_rows`, `mae`, `rmse` and `r2` over each group's labelled rows."""
    labelled_df = df.filter(f"{target_col} IS NOT NULL")
    return aggregate(
        labelled_df,
        group_by,
        {"n_rows": "count(*)", **error_metrics(target_col, prediction_col)},
    )


def model_scores(
    df: DataFrame,
    prediction_cols: Sequence[str],
    group_by: Sequence[str] = (),
    target_col: str = "target",
) -> DataFrame:
    """Compute `regression_scores` for multiple prediction columns in a single aggregation.

    Returns one row per group and `model_name`; `model_order` is the model's one-based position.
    """
    agg_exprs, records = {"n_rows": "count(*)"}, []
    for model_order, prediction_col in enumerate(prediction_cols, 1):
        record = {
            "model_name": literal(prediction_col),
            "model_order": str(model_order),
        }
        for metric, expr in error_metrics(target_col, prediction_col).items():
            record[metric] = f"_{metric}_{model_order}"
            agg_exprs[record[metric]] = expr
        records.append(record)
    labelled_df = df.filter(f"{target_col} IS NOT NULL")
    return aggregate(labelled_df, group_by, agg_exprs).selectExpr(
        *group_by, "n_rows", explode_records(records)
    )


def rank_by_error(
    scores_df: DataFrame, tie_breaker: str = "model_order", group_by: Sequence[str] = ()
) -> DataFrame:
    """Rank models (one row each) by ascending `mae`, adding a one-based `place` and `is_best`."""
    # The scores are small; an always-false key avoids Spark's unpartitioned window warning.
    partition_by = ", ".join(group_by) or "isnan(mae)"
    order_by = f"{ROUNDED_MAE} NULLS LAST, {tie_breaker}"
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return scores_df.selectExpr("*", f"{rank_expr} AS place").selectExpr(
        "*", "place = 1 AS is_best"
    )


def best_per_family(scores_df: DataFrame) -> DataFrame:
    """Return the lowest-MAE model in each family (the model name up to the first "_")."""
    scored_df = scores_df.filter("mae IS NOT NULL")
    with_family_df = scored_df.selectExpr(
        "*", "substring_index(model_name, '_', 1) AS family"
    )
    best_model_expr = (
        f"min_by(struct(model_name, mae), struct({ROUNDED_MAE}, model_order))"
    )
    best_models_df = aggregate(
        with_family_df,
        ["family"],
        {"n_models": "CAST(count(*) AS INT)", "_best": best_model_expr},
    )
    return best_models_df.selectExpr("family", "n_models", "_best.*")
