"""Features derived from aggregates over the rows that share a grouping key.

They use an aggregation and a join rather than a window: partial aggregation reduces hot-key skew
before the shuffle, and all features with the same key share one aggregation and one join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.functions.numeric import ratio
from shelfcast.functions.sql import array, literal
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.quantiles import MEDIAN, exact_quantiles
from shelfcast.operators.splits import Folds
from shelfcast.operators.step import Step
from shelfcast.session import run_concurrently


@dataclass(frozen=True)
class GroupFeature:
    """A feature defined by a SQL formula over one column's group statistics.

    `statistics` are names of Spark aggregate functions; "median" is exact. Each appears in the
    formula as a placeholder, as in "price - {avg}".
    """

    column: str
    by: tuple[str, ...]
    statistics: tuple[str, ...]
    formula: str


def statistic(
    agg_func: str, column: str, *by: str, fill: float | None = None
) -> GroupFeature:
    """Define a feature as one group statistic, defaulting to `fill` where it is null."""
    placeholder = f"{{{agg_func}}}"
    formula = (
        placeholder if fill is None else f"coalesce({placeholder}, {literal(fill)})"
    )
    return GroupFeature(column, by, (agg_func,), formula)


def mean_deviation(column: str, *by: str) -> GroupFeature:
    """Define a feature as the row's value minus its group mean."""
    return GroupFeature(column, by, ("avg",), f"{column} - {{avg}}")


def mean_ratio(column: str, *by: str) -> GroupFeature:
    """Define a feature as the row's value divided by its group mean."""
    return GroupFeature(column, by, ("avg",), ratio(column, "{avg}"))


def frequency(column: str, *by: str) -> GroupFeature:
    """Define a feature as the group's count of non-null `column` values, including duplicates."""
    return statistic("count", column, *by)


def dispersion(column: str, *by: str) -> GroupFeature:
    """Define a feature as the group's sample coefficient of variation; 0 for a single value."""
    return GroupFeature(
        column, by, ("stddev", "avg"), ratio("coalesce({stddev}, 0D)", "{avg}")
    )


def fit_group_features(
    rows: DataFrame, features: Mapping[str, GroupFeature], folds: Folds | None = None
) -> Step:
    """Compute the group statistics and return a step that adds the named features.

    If `folds` is given, rows assigned to a fold get out-of-fold statistics.
    """
    columns = {}
    aggs_by_key = defaultdict(dict)
    median_features = {}
    for name, feature in features.items():
        stat_exprs = {}
        for agg_func in feature.statistics:
            stat_col = f"_{agg_func}_{feature.column}_by_{'_and_'.join(feature.by)}"
            stat_col += "_views" if folds else ""
            stat_exprs[agg_func] = folds.own_view(stat_col) if folds else stat_col
            if agg_func == "median":
                median_features[stat_col] = feature
            else:
                agg_expr = f"{agg_func}({feature.column})"
                aggs_by_key[feature.by][stat_col] = (
                    folds.views_of(agg_expr) if folds else agg_expr
                )
        columns[name] = feature.formula.format(**stat_exprs)

    tasks = [
        partial(Lookup.of_groups, rows, by, aggs) for by, aggs in aggs_by_key.items()
    ]
    tasks += [
        partial(_median_lookup, rows, feature.column, feature.by, stat_col, folds)
        for stat_col, feature in median_features.items()
    ]
    return Step(columns, tuple(run_concurrently(rows.sparkSession, tasks)))


def _median_lookup(
    rows: DataFrame, column: str, by: Sequence[str], name: str, folds: Folds | None
) -> Lookup:
    if folds is None:
        return Lookup.of(exact_quantiles(rows, column, {name: MEDIAN}, by), by)
    # Medians cannot be merged across folds, so replicate each row into every view that includes it.
    views = range(folds.count + 1)
    explode_expr = f"explode({array(map(str, views))}) AS _view"
    exploded_df = rows.selectExpr(*by, column, folds.column, explode_expr)
    oof_df = exploded_df.filter(f"_view IS DISTINCT FROM {folds.column}")
    medians_df = exact_quantiles(oof_df, column, {"_median": MEDIAN}, [*by, "_view"])
    pivot_expr = array(f"max(IF(_view = {view}, _median, NULL))" for view in views)
    return Lookup.of(aggregate(medians_df, by, {name: pivot_expr}), by)
