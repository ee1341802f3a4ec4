"""Helpers to union and separate train/test splits and assign cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfcast.functions.folds import DEFAULT_SEED, hash_fold, shuffle_key
from shelfcast.functions.numeric import bin_index
from shelfcast.functions.sql import array, literal, quote_identifier
from shelfcast.operators.ordering import number_rows
from shelfcast.operators.step import Step
from shelfcast.schema import TEST, TRAIN

IS_TRAIN = f"split = {literal(TRAIN)}"
IS_TEST = f"split = {literal(TEST)}"


def tag_split(df: DataFrame, split: str) -> DataFrame:
    """Prepend a constant `split` column."""
    return df.selectExpr(f"{literal(split)} AS split", "*")


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test by name with a `split` tag, filling missing columns with null."""
    return tag_split(train_df, TRAIN).unionByName(
        tag_split(test_df, TEST), allowMissingColumns=True
    )


def separate_splits(
    df: DataFrame, target_col: str = "target", drop_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return train rows with the target and test rows without it, preserving column order."""
    train_df = df.filter(IS_TRAIN).drop("split", *drop_cols)
    return train_df, df.filter(IS_TEST).drop("split", target_col, *drop_cols)


def align_columns(
    df: DataFrame, reference_df: DataFrame, fill_value: float = 0
) -> DataFrame:
    """Conform `df` to the schema of `reference_df`, filling missing columns with `fill_value`."""
    existing_cols = {name: df[quote_identifier(name)] for name in df.columns}
    return df.select(
        [
            existing_cols.get(name, lit(fill_value)).cast(dtype).alias(name)
            for name, dtype in reference_df.dtypes
        ]
    )


@dataclass(frozen=True)
class Folds:
    """A column of fold numbers from 0 to `count` - 1, null for rows outside cross-validation.

    An out-of-fold statistic is stored per key as an array: element f excludes fold f, and the last
    element, used by rows without a fold, covers all rows. A single aggregation computes them all.
    """

    column: str
    count: int
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {self.count}"
            )

    def assignment(self, key: str = "row_id") -> Step:
        """Return a step that assigns folds to train rows by hashing `key`; other rows get null."""
        return Step(
            {
                self.column: f"IF({IS_TRAIN}, {hash_fold(key, self.count, self.seed)}, NULL)"
            }
        )

    def views_of(self, agg_expr: str) -> str:
        """Return an array expression of an aggregate call's out-of-fold and full-data results."""
        out_of_fold_exprs = [
            f"{agg_expr} FILTER (WHERE {self.column} IS DISTINCT FROM {fold})"
            for fold in range(self.count)
        ]
        return array([*out_of_fold_exprs, agg_expr])

    def own_view(self, fold_stats: str) -> str:
        """Select the row's out-of-fold statistic, or the full-data one if it has no fold."""
        return f"{fold_stats}[coalesce({self.column}, {self.count})]"

    def full_view(self, fold_stats: str) -> str:
        return f"{fold_stats}[{self.count}]"


def assign_equal_folds(
    df: DataFrame,
    key: str,
    n_folds: int,
    seed: int = DEFAULT_SEED,
    output_col: str = "fold",
) -> DataFrame:
    """Assign rows to equal-sized folds in a seeded random order. `key` must be unique.

    If the row count is not divisible by `n_folds`, the first folds get one extra row each.
    """
    keyed_df = df.selectExpr("*", f"{shuffle_key(key, seed)} AS _shuffle")
    numbered_df = number_rows(keyed_df, ["_shuffle", key], name="_place")
    fold_size, remainder = divmod(df.count(), n_folds)
    fold_starts = [
        fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)
    ]
    fold_expr = bin_index("_place", fold_starts, right_closed=False)
    return numbered_df.selectExpr(*df.columns, f"{fold_expr} AS {output_col}")
