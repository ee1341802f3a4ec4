"""Target encoding of categorical columns, smoothed towards the global mean."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.functions.sql import literal
from shelfcast.operators.frames import aggregate, unpivot_levels
from shelfcast.operators.lookup import Lookup, split_lookups_by_column
from shelfcast.operators.one_hot import index_levels
from shelfcast.operators.splits import Folds
from shelfcast.operators.step import Step
from shelfcast.session import run_concurrently

# Weight of the global mean in each category's encoding, as a pseudo-count of rows.
DEFAULT_SMOOTHING = 20.0


def smoothed_mean(total: str, count: str, prior: str, smoothing: float) -> str:
    """Return SQL for (total + smoothing * prior) / (count + smoothing), or the prior if no rows."""
    prior_weight = literal(float(smoothing))
    return f"coalesce(try_divide({total} + {prior_weight} * {prior}, {count} + {prior_weight}), {prior})"


@dataclass(frozen=True)
class TargetTotals:
    """Target sums and counts per level of each key column, with the global mean as the prior.

    With folds, a row assigned to a fold uses out-of-fold totals. The prior is always computed from
    all labelled rows, so a small amount of target leakage remains.
    """

    lookups: Mapping[str, Lookup]
    prior: float | None
    folds: Folds | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        target: str = "target",
        folds: Folds | None = None,
        *,
        indexed: bool = False,
    ) -> TargetTotals:
        """Aggregate the non-null targets for all keys and folds in one scan.

        If `indexed`, the lookups also include level indices, so that `OneHot` can reuse the same
        scan and joins.
        """
        level_columns = ["column_name", "level"]
        fold_columns = [folds.column] if folds else []
        input_df = df if indexed else df.filter(f"{target} IS NOT NULL")
        agg_exprs = {"total": f"sum({target})", "count": f"count({target})"}
        totals = aggregate(
            unpivot_levels(input_df, keys, [target, *fold_columns]),
            [*level_columns, *fold_columns],
            agg_exprs,
        )
        if folds:
            fold_agg_exprs = {
                name: folds.views_of(f"sum({name})") for name in agg_exprs
            }
            totals = aggregate(totals, level_columns, fold_agg_exprs)
        key_types = dict(df.selectExpr(*keys).dtypes)
        lookups, prior = run_concurrently(
            df.sparkSession,
            [
                lambda: split_lookups_by_column(
                    index_levels(totals) if indexed else totals, key_types
                ),
                lambda: df.selectExpr(f"avg({target})").first()[0],
            ],
        )
        return cls(lookups, prior, folds)

    def count(self, key: str, *, in_sample: bool = False) -> str:
        """Return SQL for the number of labelled rows used to encode the row's level, if any."""
        return self._visible(f"_{key}_count", in_sample)

    def mean(self, key: str, smoothing: float, *, in_sample: bool = False) -> str:
        """Return SQL for the smoothed target mean; `in_sample` includes the row's own fold."""
        total = self._visible(f"_{key}_total", in_sample)
        count = self.count(key, in_sample=in_sample)
        return smoothed_mean(total, count, literal(self.prior), smoothing)

    def step(self, columns: Mapping[str, str]) -> Step:
        """Build a step that adds columns defined with `count` and `mean` expressions."""
        return Step(columns, tuple(self.lookups.values()))

    def encoding(
        self, smoothing: float = DEFAULT_SMOOTHING, keys: Sequence[str] = ()
    ) -> Step:
        """Build a step adding `<key>_te` for `keys` (default: all). Unseen levels get the prior."""
        return self.step(
            {f"{key}_te": self.mean(key, smoothing) for key in keys or self.lookups}
        )

    def _visible(self, stat_column: str, in_sample: bool) -> str:
        if self.folds is None:
            return stat_column
        return (
            self.folds.full_view(stat_column)
            if in_sample
            else self.folds.own_view(stat_column)
        )
