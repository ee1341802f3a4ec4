"""Category indexing and one-hot encoding, dropping the first level of each column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from shelfcast.functions.categorical import dense_flags
from shelfcast.functions.sql import array, literal
from shelfcast.operators.frames import unpivot_levels
from shelfcast.operators.lookup import Lookup, split_lookups_by_column
from shelfcast.operators.ordering import number_rows
from shelfcast.operators.step import Step
from shelfcast.session import SORT_ROWS
from shelfcast.storage.scratch import checkpoint_with_count

MAX_FLAG_COLUMNS = 10_000


def index_levels(levels_df: DataFrame) -> DataFrame:
    """Add a zero-based `level_index` to distinct (column_name, level) rows, in code point order."""
    levels_df, n_levels = checkpoint_with_count(levels_df.filter("level IS NOT NULL"))
    if n_levels <= SORT_ROWS.of(levels_df.sparkSession):
        index_expr = "row_number() OVER (PARTITION BY column_name ORDER BY level) - 1"
        return levels_df.selectExpr("*", f"{index_expr} AS level_index")
    numbered_df = number_rows(levels_df, ["level"], ["column_name"], "_place")
    return numbered_df.selectExpr(
        *levels_df.columns, "CAST(_place AS INT) AS level_index"
    )


@dataclass(frozen=True)
class OneHot:
    """A fitted one-hot encoder for a set of categorical columns.

    Every level except a column's first gets a flag named `<column>_<level>`, indexed from 0 by
    column, then level. Null, first and unseen levels encode as all zeros. `step` adds one compact
    level index per column, and the other methods build expressions over those indexes, so wide
    arrays are never stored or shuffled.
    """

    lookups: Mapping[str, Lookup]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OneHot:
        levels_df = index_levels(unpivot_levels(df, columns).distinct())
        return cls(
            split_lookups_by_column(levels_df, dict(df.selectExpr(*columns).dtypes))
        )

    @property
    def n_flags(self) -> int:
        return sum(self._width(column) for column in self.lookups)

    @property
    def level_counts(self) -> dict[str, int]:
        """The number of levels for each index column added by `step`."""
        return {
            f"{column}_index": lookup.n_keys for column, lookup in self.lookups.items()
        }

    def step(self) -> Step:
        """Return a step that adds `<column>_index`, which is null for null or unseen levels."""
        columns = {
            f"{column}_index": f"_{column}_level_index" for column in self.lookups
        }
        return Step(columns, tuple(self.lookups.values()))

    def set_flag_names(self) -> str:
        """Return an array expression with the names of the row's active flags."""
        return self._of_set_flags(
            {column: _flag_name(column) for column in self.lookups}
        )

    def set_flag_numbers(self) -> str:
        """Return an array expression with the indexes of the row's active flags."""
        return self._of_set_flags(
            {
                column: self._flag_number(column, f"{column}_index")
                for column in self.lookups
            }
        )

    def dense_flags(self) -> str:
        """Return a dense array expression with 1 or 0 for every flag."""
        return dense_flags(self.level_counts)

    def unseen_count(self) -> str:
        """Return an expression counting the row's non-null values not seen during fitting."""
        return " + ".join(
            f"CAST({column} IS NOT NULL AND {column}_index IS NULL AS INT)"
            for column in self.lookups
        )

    def flag_table(self) -> DataFrame:
        """Return one row per flag, with its `flag_number` and `flag_name`."""
        flag_dfs = [
            lookup.table.filter(f"_{column}_level_index > 0").selectExpr(
                f"{self._flag_number(column, f'_{column}_level_index')} AS flag_number",
                f"{_flag_name(column)} AS flag_name",
            )
            for column, lookup in self.lookups.items()
        ]
        return reduce(DataFrame.unionByName, flag_dfs)

    def as_columns(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with one 0/1 column per flag, for export.

        Levels that differ only in case produce column names that require `spark.sql.caseSensitive`.
        """
        if self.n_flags > MAX_FLAG_COLUMNS:
            raise ValueError(
                f"{self.n_flags} flags are too many for columns; use the flag arrays"
            )
        encoded_df = (
            self.step().apply(df).selectExpr("*", f"{self.dense_flags()} AS _flags")
        )
        flag_rows = sorted(self.flag_table().collect())
        flag_cols = [
            encoded_df["_flags"][index].alias(name) for index, name in flag_rows
        ]
        return encoded_df.select(
            *(name for name in df.columns if name not in self.lookups), *flag_cols
        )

    def _width(self, column: str) -> int:
        return max(self.lookups[column].n_keys - 1, 0)

    def _flag_number(self, column: str, index_col: str) -> str:
        columns = list(self.lookups)
        offset = sum(map(self._width, columns[: columns.index(column)]))
        return f"{offset} + {index_col} - 1"

    @staticmethod
    def _of_set_flags(exprs: Mapping[str, str]) -> str:
        empty_array = array([])
        array_exprs = (
            f"IF({column}_index > 0, {array([expr])}, {empty_array})"
            for column, expr in exprs.items()
        )
        return f"concat({', '.join(array_exprs)})"


def _flag_name(column: str) -> str:
    return f"concat({literal(column + '_')}, {column})"
