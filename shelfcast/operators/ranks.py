"""Quantile binning and percentile ranks."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from shelfcast.functions.numeric import bin_index
from shelfcast.functions.sql import all_not_null, array, explode_records, literal
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ordering import number_rows, running_total
from shelfcast.operators.quantiles import (
    DEFAULT_ACCURACY,
    exact_quantiles,
    sketched_quantiles,
)
from shelfcast.operators.step import Step
from shelfcast.session import BROADCAST_BYTES
from shelfcast.storage.scratch import checkpoint_with_count

# Seven binary search steps cover a grid of 127 quantiles, for a rank error of at most 0.004.
_GRID_HALVINGS = 7
# Size of one packed (value, rank) pair, and the approximate bucket size scanned per row.
_PACKED_BYTES = 16
_BUCKET_VALUES = 64


def quantile_edges(
    df: DataFrame, column: str, n_bins: int, accuracy: int | None = None
) -> list[float]:
    """Return `n_bins` + 1 edges from minimum to maximum, or an empty list if there are no values."""
    fractions = {f"edge_{k}": Fraction(k, n_bins) for k in range(n_bins + 1)}
    if accuracy is not None:
        return list(
            sketched_quantiles(df, column, fractions, accuracy=accuracy).first() or ()
        )
    # Columns such as prices have many duplicates, so pre-aggregate to scan the input only once.
    counts_df, n_rows = checkpoint_with_count(
        aggregate(df, [column], {"_repeats": "count(*)"})
    )
    edges_df = exact_quantiles(
        counts_df, column, fractions, repeats="_repeats", n_rows=n_rows
    )
    return list(edges_df.first() or ())


def fit_quantile_bins(
    df: DataFrame,
    column: str,
    output_col: str,
    n_bins: int = 10,
    accuracy: int | None = None,
) -> Step:
    """Fit a step that assigns values to right-closed quantile bins, numbered from 0.

    Edges are deduplicated, so ties share a bin and there may be fewer than `n_bins` bins. If all
    values are equal there are no bins, and every row gets null.
    """
    edges = sorted(set(quantile_edges(df, column, n_bins, accuracy)))
    if len(edges) < 2:
        return Step({output_col: "CAST(NULL AS INT)"})
    return Step({output_col: bin_index(column, edges[1:-1], right_closed=True)})


def quantile_bin_counts(
    df: DataFrame, column: str, n_bins: int = 10, accuracy: int | None = None
) -> DataFrame:
    """Return the one-based `bin_no`, `upper_edge` and exact `n_rows` of each quantile bin.

    Duplicate edges produce empty bins. The result is empty if there are no non-null values.
    """
    edges = quantile_edges(df, column, n_bins, accuracy)[1:] or [None] * n_bins
    binned_df = df.selectExpr(
        f"{bin_index(column, edges[:-1], right_closed=True)} AS _bin"
    )
    count_exprs = {f"_in_{i}": f"count_if(_bin = {i})" for i in range(n_bins)}
    bins = [
        {"bin_no": str(i + 1), "upper_edge": literal(edge), "n_rows": f"_in_{i}"}
        for i, edge in enumerate(edges)
    ]
    return (
        aggregate(binned_df, [], count_exprs)
        .selectExpr(explode_records(bins))
        .filter("upper_edge IS NOT NULL")
    )


def fit_percentile_rank(
    df: DataFrame, column: str, group_by: Sequence[str], output_col: str
) -> Step:
    """Fit exact percentile ranks: ascending rank, with ties averaged, divided by group size.

    Ranks lie in (0, 1]. They are computed once per distinct value, so a value not seen in its
    group during fitting gets null.
    """
    keys = [*group_by, column]
    counts_df = aggregate(df.filter(all_not_null(keys)), keys, {"_ties": "count(*)"})
    ranks_df = running_total(counts_df, "_ties", [column], group_by).selectExpr(
        *keys, f"(weight_before + (_ties + 1) / 2) / weight_total AS _{output_col}"
    )
    return Step({output_col: f"_{output_col}"}, (Lookup.of(ranks_df, keys),))


def fit_packed_percentile_rank(
    df: DataFrame, column: str, group_by: Sequence[str], output_col: str
) -> list[Step]:
    """Like `fit_percentile_rank`, but pack the ranks into arrays if that avoids a shuffle join.

    One row per hash bucket of a group's values takes about a quarter of the space of one row per
    value. The lookup stays unpacked if it can already be broadcast, or is too large even packed.
    """
    unpacked_step = fit_percentile_rank(df, column, group_by, output_col)
    [rank_lookup], threshold = unpacked_step.lookups, BROADCAST_BYTES.of(
        df.sparkSession
    )
    if not _PACKED_BYTES * rank_lookup.n_keys <= threshold < rank_lookup.n_bytes:
        return [unpacked_step]
    max_group_size = (
        aggregate(rank_lookup.table, group_by, {"_size": "count(*)"})
        .selectExpr("max(_size)")
        .first()[0]
    )
    bucket_col = f"_{output_col}_bucket"
    values_col = f"_{output_col}_values"
    ranks_col = f"_{output_col}_ranks"
    bucket_step = Step(
        {
            bucket_col: f"pmod(xxhash64({column}), {1 + max_group_size // _BUCKET_VALUES})"
        }
    )
    keys = [*group_by, bucket_col]
    agg_exprs = {"_pairs": f"collect_list(struct({column}, _{output_col}))"}
    packed_df = aggregate(
        bucket_step.apply(rank_lookup.table), keys, agg_exprs
    ).selectExpr(
        *keys,
        f"_pairs.{column} AS {values_col}",
        f"_pairs._{output_col} AS {ranks_col}",
    )
    packed_lookup = Lookup.of(packed_df, keys)
    if packed_lookup.n_bytes > threshold:
        return [unpacked_step]
    rank_expr = (
        f"get({ranks_col}, CAST(array_position({values_col}, {column}) AS INT) - 1)"
    )
    return [bucket_step, Step({output_col: rank_expr}, (packed_lookup,))]


def fit_indexed_percentile_rank(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    output_col: str,
    fanout: int = 256,
) -> list[Step]:
    """Like `fit_percentile_rank`, but rank unseen values at the count of smaller values plus 0.5.

    Each group's distinct values form a search tree with one lookup per level. A node holds at most
    `fanout` values, regardless of group size. Percentile ranks are capped at 1.
    """
    keys = [*group_by, column]
    node_keys = [*group_by, "_node"]
    counts_df = aggregate(df.filter(all_not_null(keys)), keys, {"_ties": "count(*)"})
    numbered_df = number_rows(
        running_total(counts_df, "_ties", [column], group_by),
        [column],
        group_by,
        "_node",
    )

    def build_parent_level(
        children_df: DataFrame, entry_expr: str, *extra_exprs: str
    ) -> Lookup:
        entries_df = children_df.selectExpr(
            *group_by, f"_node DIV {fanout} AS _node", f"{entry_expr} AS _entry"
        )
        nodes_df = aggregate(
            entries_df, node_keys, {"_entries": "sort_array(collect_list(_entry))"}
        )
        return Lookup.of(
            nodes_df.selectExpr(*node_keys, "_entries.low AS _lows", *extra_exprs),
            node_keys,
        )

    # A leaf stores two numbers per value: the value itself and the starting rank of its ties.
    entry_expr = f"struct({column} AS low, weight_before, weight_before + _ties AS upto, weight_total)"
    bounds_expr = "array_prepend(_entries.upto, _entries[0].weight_before) AS _bounds"
    levels = [
        build_parent_level(
            numbered_df,
            entry_expr,
            bounds_expr,
            "_entries[0].weight_total AS _n_ranked",
        )
    ]
    while not levels[0].table.filter("_node > 0").isEmpty():
        levels.insert(0, build_parent_level(levels[0].table, "struct(_lows[0] AS low)"))

    strides = array(
        str(2**power) for power in reversed(range((fanout - 1).bit_length()))
    )
    index_expr = f"aggregate({strides}, 0, (n, s) -> IF(get(_lows, n + s) <= {column}, n + s, n))"
    tie_adjustment = (
        f"(_bounds[own + 1] - _bounds[own]) * (1 + sign({column} - _lows[own])) / 2"
    )
    percentile_expr = f"(_bounds[own] + {tie_adjustment} + 0.5D) / _n_ranked"
    rank_expr = f"transform(array({index_expr}), own -> {percentile_expr})[0]"
    is_rankable = all_not_null([column, "_lows"])
    return [
        Step({"_node": "0L"}),
        *(
            Step({"_node": f"_node * {fanout} + {index_expr}"}, (level,))
            for level in levels[:-1]
        ),
        Step(
            {output_col: f"IF({is_rankable}, least({rank_expr}, 1D), NULL)"},
            (levels[-1],),
        ),
    ]


def fit_sketched_percentile_rank(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    output_col: str,
    accuracy: int = DEFAULT_ACCURACY,
) -> Step:
    """Approximate `fit_percentile_rank` without sorting or shuffling the input rows.

    The error is at most 0.004 + 1 / accuracy. Each group stores an evenly spaced grid of
    approximate quantiles. The fractions of grid points below a value and at or below it estimate
    its minimum and maximum rank, regardless of the number of ties.
    """
    n_points = 2**_GRID_HALVINGS - 1
    grid_col = f"_{output_col}_grid"
    size_col = f"_{output_col}_size"
    probabilities = array(literal((i + 0.5) / n_points) for i in range(n_points))
    agg_exprs = {
        grid_col: f"percentile_approx({column}, {probabilities}, {accuracy})",
        size_col: "count(*)",
    }
    grid_lookup = Lookup.of_groups(
        df.filter(all_not_null([column])), group_by, agg_exprs
    )

    strides = array(str(2**power) for power in reversed(range(_GRID_HALVINGS)))
    n_below, n_at_or_below = (
        f"aggregate({strides}, 0, (n, s) -> IF({grid_col}[n + s - 1] {comparison} {column}, n + s, n))"
        for comparison in ("<", "<=")
    )
    rank_expr = (
        f"least(({n_below} + {n_at_or_below}) / {2 * n_points} + 0.5D / {size_col}, 1D)"
    )
    return Step(
        {output_col: f"IF({all_not_null([column, grid_col])}, {rank_expr}, NULL)"},
        (grid_lookup,),
    )
