"""Aggregate expressions for regression metrics, computed over all rows in a group."""

from __future__ import annotations


def mae(target: str, prediction: str) -> str:
    return f"avg(abs({target} - ({prediction})))"


def mse(target: str, prediction: str) -> str:
    return f"avg(pow({target} - ({prediction}), 2))"


def rmse(target: str, prediction: str) -> str:
    return f"sqrt({mse(target, prediction)})"


def r2(target: str, prediction: str) -> str:
    """Return 1 - SSE/SST, or null for a constant target, whose variance may round to above 0."""
    unexplained_ratio = f"try_divide({mse(target, prediction)}, var_pop({target}))"
    return f"IF(min({target}) < max({target}), 1 - {unexplained_ratio}, NULL)"


def error_metrics(target: str, prediction: str) -> dict[str, str]:
    """Return the MAE, RMSE and R-squared expressions, keyed by metric name."""
    return {
        "mae": mae(target, prediction),
        "rmse": rmse(target, prediction),
        "r2": r2(target, prediction),
    }
