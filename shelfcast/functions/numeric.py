"""Arithmetic expressions that return null instead of NaN, infinity or an error when undefined."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from shelfcast.functions.sql import literal

# Added to the denominator so that a zero weight or zero mean gives a large but finite ratio.
EPSILON = 1e-3


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def age(year: str, as_of: int) -> str:
    """Return the years from `year` to the fixed year `as_of`, independent of the run date."""
    return f"try_subtract({as_of}, {year})"


def product(left: str, right: str) -> str:
    return finite_or_null(f"({left}) * ({right})")


def square(value: str) -> str:
    return product(value, value)


def log1p(value: str) -> str:
    """Return the natural logarithm of 1 + value, or null if value <= -1."""
    return f"log1p({value})"


def safe_sqrt(value: str) -> str:
    """Return the square root, or null for negative values."""
    return f"IF({value} >= 0, sqrt({value}), NULL)"


def ratio(numerator: str, denominator: str, epsilon: float = EPSILON) -> str:
    """Return numerator / (denominator + epsilon), or null on division by zero."""
    return finite_or_null(
        f"try_divide({numerator}, {denominator} + {literal(epsilon)})"
    )


def bin_index(value: str, edges: Sequence[float], *, right_closed: bool) -> str:
    """Return the zero-based bin index using binary search over ascending inner bin edges.

    A value equal to an edge falls in the lower bin if `right_closed`, otherwise in the upper bin.
    """
    comparison_op = "<=" if right_closed else "<"

    def bisect(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        lower_expr = bisect(low, mid)
        upper_expr = bisect(mid + 1, high)
        return f"IF({value} {comparison_op} {literal(edges[mid])}, {lower_expr}, {upper_expr})"

    return f"IF({value} IS NULL, NULL, {bisect(0, len(edges))})"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Return the weighted sum, or null if any value is null, even one with zero weight."""
    terms = (f"{literal(float(weight))} * {value}" for value, weight in weights.items())
    return f"({' + '.join(terms)})"


def arithmetic_mean(values: Sequence[str]) -> str:
    return f"(({' + '.join(values)}) / {len(values)})"
