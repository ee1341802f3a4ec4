"""Shared training data and the protocols that learners and models implement."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol, TypeVar

from pyspark.sql import DataFrame

from shelfcast.functions.categorical import dense_flags
from shelfcast.functions.sql import double_array, literal
from shelfcast.operators.splits import IS_TEST

T = TypeVar("T")

ROW_COLUMNS = ("split", "row_id", "fold", "target")


@dataclass(frozen=True)
class Design:
    """The feature columns of a model.

    `categorical` maps a column of zero-based category indexes to its number of levels. Each is
    one-hot encoded with the first level dropped, and placed after the numeric features.
    """

    numeric: tuple[str, ...]
    categorical: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    @property
    def n_features(self) -> int:
        return len(self.numeric) + sum(
            max(count - 1, 0) for count in self.categorical.values()
        )

    @property
    def dense_features(self) -> str:
        """The SQL expression that assembles all features into one array of doubles."""
        return f"concat({double_array(self.numeric)}, {dense_flags(self.categorical, 'DOUBLE')})"


class TrainingData:
    """A dataset with `split`, `row_id`, `fold`, `target` and the non-null features of a design.

    Derived results are cached and shared between learners, so they are computed once for all fits.
    """

    def __init__(self, df: DataFrame, design: Design) -> None:
        self.rows = df
        self.design = design
        self.spark = df.sparkSession
        self._derived: dict[Callable, Any] = {}
        self._lock = threading.RLock()

    @property
    def labelled(self) -> DataFrame:
        return self.rows.filter("target IS NOT NULL")

    @property
    def to_predict(self) -> DataFrame:
        """The labelled rows and the test rows."""
        return self.rows.filter(f"target IS NOT NULL OR {IS_TEST}")

    def derived(self, derive: Callable[[TrainingData], T]) -> T:
        """Return `derive(self)`, computing and caching it on first use."""
        with self._lock:
            if derive not in self._derived:
                self._derived[derive] = derive(self)
            return self._derived[derive]


class Model(Protocol):
    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Return the DataFrame with a prediction column added."""

    def summary(self) -> dict[str, Any]:
        """Return a JSON-serialisable summary of the fit."""


@dataclass(frozen=True)
class Unfitted:
    """A placeholder model for a fit with no labelled rows. Always predicts null."""

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        return df.selectExpr("*", f"{literal(None)} AS {output_col}")

    def summary(self) -> dict[str, Any]:
        return {}


class Learner(Protocol):
    def folds(self, data: TrainingData) -> list[int]:
        """Return the folds with labelled rows, as found during this learner's data preparation."""

    def fit(self, data: TrainingData, held_out: int | None = None) -> Model:
        """Fit on the labelled rows outside the `held_out` fold."""

    def settings(self) -> dict[str, Any]:
        """Return the learner's settings as JSON-serialisable values."""
