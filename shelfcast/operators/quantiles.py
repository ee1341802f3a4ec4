"""Exact and approximate quantiles per group, in bounded memory.

Spark's exact `percentile` holds all distinct values of a group in one task. `exact_quantiles`
instead prunes a large group using histograms, which are partially aggregated before the shuffle,
until only a few values around each target rank are left to sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from shelfcast.functions.sql import to_select_exprs, all_not_null, array, literal
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ordering import preceding_sum, group_sum
from shelfcast.session import SORT_ROWS

MEDIAN = Fraction(1, 2)
QUARTILES = {"q1": Fraction(1, 4), "median": MEDIAN, "q3": Fraction(3, 4)}
# An approximate quantile has a relative rank error of at most 1 / accuracy.
DEFAULT_ACCURACY = 10_000

_HISTOGRAM_CELLS = 16_384
_RANGE_AGGREGATES = {
    "_entries": "count(*)",
    "_min": "min(_value)",
    "_max": "max(_value)",
}


def quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Mapping[str, Fraction],
    group_by: Sequence[str] = (),
    accuracy: int | None = None,
) -> DataFrame:
    """Compute exact quantiles, or approximate ones if `accuracy` is given."""
    if accuracy is None:
        return exact_quantiles(df, value_col, fractions, group_by)
    return sketched_quantiles(df, value_col, fractions, group_by, accuracy)


def sketched_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Mapping[str, Fraction],
    group_by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate `exact_quantiles` in one pass; each result is a value present in the group."""
    probabilities = array(literal(float(fraction)) for fraction in fractions.values())
    agg_exprs = {
        "_found": f"percentile_approx({value_col}, {probabilities}, {accuracy})"
    }
    quantiles_df = aggregate(
        df.filter(all_not_null([*group_by, value_col])), group_by, agg_exprs
    )
    quantile_exprs = {name: f"_found[{i}]" for i, name in enumerate(fractions)}
    return quantiles_df.filter("_found IS NOT NULL").selectExpr(
        *group_by, *to_select_exprs(quantile_exprs)
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Mapping[str, Fraction],
    group_by: Sequence[str] = (),
    *,
    repeats: str = "1",
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per group with non-null values, and one column per named quantile.

    Quantile q of n sorted values lies at zero-based position q * (n - 1), interpolated linearly.
    Positions use integer arithmetic, so a quantile that falls on a value equals it exactly.
    `repeats` is each row's frequency weight. Pass the input size as `n_rows`, if known, to skip
    the scan for large groups on small inputs.
    """
    # The optimiser would constant-fold a literal key, making the joins below nested loop joins.
    key_exprs = {name: name for name in group_by} or {"_whole": f"isnan({value_col})"}
    group_keys = list(key_exprs)
    values_df = df.filter(all_not_null([*group_by, value_col])).selectExpr(
        *to_select_exprs(key_exprs),
        f"CAST({value_col} AS DOUBLE) AS _value",
        f"CAST({repeats} AS BIGINT) AS _count",
        "0L AS _below",
        "0L AS _above",
    )
    max_sort_rows = SORT_ROWS.of(df.sparkSession)
    if n_rows is None or n_rows > max_sort_rows:
        values_df = _narrow_large_groups(
            values_df, group_keys, list(fractions.values()), max_sort_rows
        )

    ranked_df = _with_ranks(
        values_df.repartition(*group_keys), [*group_keys, "_below", "_above"], "_value"
    )
    quantile_exprs = {
        name: _interpolate_quantile(fraction) for name, fraction in fractions.items()
    }
    return aggregate(ranked_df, group_keys, quantile_exprs).selectExpr(
        *group_by, *fractions
    )


def _narrow_large_groups(
    values_df: DataFrame,
    group_keys: list[str],
    fractions: list[Fraction],
    max_sort_rows: int,
) -> DataFrame:
    """Prune groups larger than `max_sort_rows` to the value ranges containing a target rank.

    `_below` and `_above` count the group's values outside each contiguous range, so ranks stay
    exact. Each iteration splits the ranges that are still too large into equal-width bins.
    """
    needs_split = f"_entries > {max_sort_rows} AND _min < _max"
    bounds_df = aggregate(values_df, group_keys, _RANGE_AGGREGATES).filter(needs_split)
    large_groups = Lookup.of(
        bounds_df.selectExpr(*group_keys, "_min AS _from", "_max AS _to"), group_keys
    )
    if large_groups.n_keys == 0:
        return values_df

    range_keys = [*group_keys, "_below", "_above"]
    has_target_rank = " OR ".join(map(_is_adjacent_to_quantile, fractions))
    values_df = large_groups.attach(values_df)
    while True:
        binned_df = values_df.selectExpr(
            *range_keys, "_value", "_count", f"{_cell_index()} AS _cell"
        )
        active_df = binned_df.filter("_cell IS NOT NULL")
        histogram_df = aggregate(
            active_df,
            [*range_keys, "_cell"],
            {"_count": "sum(_count)", **_RANGE_AGGREGATES},
        )
        target_bins_df = _with_ranks(histogram_df, range_keys, "_cell").filter(
            has_target_rank
        )
        range_exprs = {
            "_now_below": "_rank",
            "_now_above": "_n - _rank - _count",
            "_from": f"IF({needs_split}, _min, NULL)",
            "_to": "_max",
        }
        next_ranges = Lookup.of(
            target_bins_df.selectExpr(
                *range_keys, "_cell", *to_select_exprs(range_exprs)
            ),
            [*range_keys, "_cell"],
        )
        values_df = (
            next_ranges.attach(binned_df)
            .filter("_cell IS NULL OR _now_below IS NOT NULL")
            .selectExpr(
                *group_keys,
                "coalesce(_now_below, _below) AS _below",
                "coalesce(_now_above, _above) AS _above",
                *["_value", "_count", "_from", "_to"],
            )
        )
        if next_ranges.table.filter("_from IS NOT NULL").isEmpty():
            # A range of identical values cannot be split, so collapse it into one weighted row.
            return aggregate(
                values_df, [*range_keys, "_value"], {"_count": "sum(_count)"}
            )


def _cell_index() -> str:
    """Return an expression for the bin of `_value` in [`_from`, `_to`]; null for final ranges."""
    direct_expr = "(_value - _from) / (_to - _from)"
    overflow_safe_expr = "(_value / 2 - _from / 2) / (_to / 2 - _from / 2)"
    scaled_value = (
        f"IF(_to - _from < double('inf'), {direct_expr}, {overflow_safe_expr})"
    )
    return f"floor({scaled_value} * {_HISTOGRAM_CELLS})"


def _with_ranks(df: DataFrame, range_keys: list[str], order_col: str) -> DataFrame:
    """Add each row's zero-based starting `_rank` within its group, and the group size `_n`."""
    return df.selectExpr(
        "*",
        f"_below + {preceding_sum('_count', range_keys, [order_col])} AS _rank",
        f"_below + _above + {group_sum('_count', range_keys, [order_col])} AS _n",
    )


def _is_adjacent_to_quantile(fraction: Fraction) -> str:
    """Return a predicate for the one or two rows with a rank less than 1 from the quantile's."""
    scaled_position = f"{fraction.numerator} * (_n - 1)"
    scale = fraction.denominator
    return f"({scale} * (_rank - 1) < {scaled_position} AND {scaled_position} < {scale} * (_rank + _count))"


def _interpolate_quantile(fraction: Fraction) -> str:
    lower, upper = (
        f"{agg_func}(IF({_is_adjacent_to_quantile(fraction)}, _value, NULL))"
        for agg_func in ("min", "max")
    )
    remainder = f"({fraction.numerator} * (max(_n) - 1)) % {fraction.denominator}"
    return f"{lower} + ({upper} - {lower}) * ({remainder} / {fraction.denominator})"
