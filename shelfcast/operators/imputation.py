"""Imputation of missing and placeholder values from rows that share a grouping key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfcast.functions.sql import all_not_null, literal
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.quantiles import MEDIAN, exact_quantiles, sketched_quantiles
from shelfcast.operators.step import Step
from shelfcast.session import SORT_ROWS
from shelfcast.storage.scratch import checkpoint_with_count


def fit_median_cascade(
    df: DataFrame,
    column: str,
    levels: Mapping[str, str],
    *,
    origin: str | None = None,
    accuracy: int | None = None,
) -> Step:
    """Impute nulls with the first available group median, falling back to the overall median.

    `levels` maps a label to a key column, most granular first. Each median includes the observed
    values and those imputed by earlier levels. The optional `origin` column records each value's
    source: 'given', a level's label or 'overall'. If `accuracy` is set, medians are approximate.
    """
    keys = list(levels.values())
    state = _CascadeState(
        df.selectExpr(*keys, column, "1L AS _repeats"), column, accuracy
    )
    sources, lookups = {"given": column}, []
    for i, (label, key) in enumerate(levels.items()):
        sources[label] = f"_{column}_{key}_median"
        state = state.condensed(keys[i:])
        lookups.append(
            Lookup.of(state.medians(sources[label], [key]), [key], f"{column} IS NULL")
        )
        state = state.filled(sources[label], lookups[-1])
    overall = state.condensed([]).medians("median", []).first()
    sources["overall"] = literal(overall["median"] if overall else None)
    return _build_coalesce_step(column, sources, origin, lookups)


@dataclass(frozen=True)
class _CascadeState:
    """Intermediate state of the median cascade. `_repeats` is each row's frequency weight."""

    table: DataFrame
    column: str
    accuracy: int | None
    n_rows: int | None = None

    def condensed(self, keys: Sequence[str]) -> _CascadeState:
        """Pre-aggregate to value counts by the remaining keys, which is all exact medians need.

        The full input is scanned once, and the table shrinks at each level until it is small.
        """
        is_small = self.n_rows is not None and self.n_rows <= SORT_ROWS.of(
            self.table.sparkSession
        )
        if is_small or self.accuracy is not None:
            return self
        counts_df = aggregate(
            self.table, [*keys, self.column], {"_repeats": "sum(_repeats)"}
        )
        table, n_rows = checkpoint_with_count(counts_df)
        return replace(self, table=table, n_rows=n_rows)

    def medians(self, output_col: str, by: Sequence[str]) -> DataFrame:
        quantile_args = self.table, self.column, {output_col: MEDIAN}, by
        if self.accuracy is not None:
            return sketched_quantiles(*quantile_args, self.accuracy)
        return exact_quantiles(*quantile_args, repeats="_repeats", n_rows=self.n_rows)

    def filled(self, median_col: str, lookup: Lookup) -> _CascadeState:
        fill_step = Step(
            {self.column: f"coalesce({self.column}, {median_col})"}, (lookup,)
        )
        return replace(self, table=fill_step.apply(self.table))


def fit_placeholder_mean(
    df: DataFrame,
    column: str,
    by: str,
    placeholder: float = 0.0,
    *,
    flag: str | None = None,
) -> Step:
    """Replace a missing-value placeholder with its group mean, computed including placeholders.

    Nulls are preserved. The optional `flag` column marks the rows that held the placeholder.
    """
    is_placeholder = f"{column} <=> {literal(placeholder)}"
    mean_col = f"_{column}_{by}_mean"
    mean_lookup = Lookup.of_groups(
        df, [by], {mean_col: f"avg({column})"}, is_placeholder
    )
    columns = {column: f"IF({is_placeholder}, {mean_col}, {column})"}
    if flag:
        columns[flag] = is_placeholder
    return Step(columns, (mean_lookup,))


def first_non_null_by_key(
    df: DataFrame,
    column: str,
    key: str,
    order_by: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each key's first non-null value, sorted by `order_by`, with its `keep` columns."""
    first_expr = (
        f"min_by(struct({', '.join([column, *keep])}), struct({', '.join(order_by)}))"
    )
    non_null_df = df.filter(all_not_null([key, column]))
    return aggregate(non_null_df, [key], {"_first": first_expr}).selectExpr(
        key, "_first.*"
    )


def fit_lookup_fill(
    lookup_df: DataFrame,
    column: str,
    key: str,
    default: str,
    *,
    origin: str | None = None,
) -> Step:
    """Fill nulls from a lookup table with one value per key, falling back to a default.

    The optional `origin` column holds 'given', 'default' or the key's name without "_id".
    """
    value_col = f"_{column}_known"
    lookup = Lookup.of(
        lookup_df.selectExpr(key, f"{column} AS {value_col}"),
        [key],
        f"{column} IS NULL",
    )
    sources = {
        "given": column,
        key.removesuffix("_id"): value_col,
        "default": literal(default),
    }
    return _build_coalesce_step(column, sources, origin, [lookup])


def fill_constants(values: Mapping[str, str | float | None]) -> Step:
    """Fill nulls in each named column with the given constant."""
    return Step(
        {name: f"coalesce({name}, {literal(value)})" for name, value in values.items()}
    )


def _build_coalesce_step(
    column: str,
    sources: Mapping[str, str],
    origin: str | None,
    lookups: Sequence[Lookup],
) -> Step:
    columns = {column: f"coalesce({', '.join(sources.values())})"}
    if origin:
        cases = [
            f"WHEN {sql} IS NOT NULL THEN {literal(label)}"
            for label, sql in sources.items()
        ]
        columns[origin] = f"CASE {' '.join(cases)} END"
    return Step(columns, tuple(lookups))
