"""Fitted transformations that can be applied to any DataFrame, saved and reloaded."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.functions.sql import to_select_exprs
from shelfcast.operators.frames import codegen_boundary
from shelfcast.operators.lookup import Lookup, join_lookups, join_lookups_for_write
from shelfcast.schema import to_ddl
from shelfcast.session import BROADCAST_BYTES, run_concurrently
from shelfcast.storage.folders import Folder
from shelfcast.storage.scratch import checkpoint

# Steps with more expressions than this get a separate codegen stage.
_MAX_FUSED_COLUMNS = 30


@dataclass(frozen=True)
class Step:
    """Columns to add or replace, defined as SQL expressions over input and lookup columns.

    Rows are transformed independently, so applying a step to a subset gives the same values.
    """

    columns: Mapping[str, str]
    lookups: tuple[Lookup, ...] = ()

    @classmethod
    def merge(cls, steps: Iterable[Step]) -> Step:
        """Combine steps into one. The steps must not depend on each other's output columns."""
        columns, lookups = {}, []
        for step in steps:
            columns.update(step.columns)
            lookups += [lookup for lookup in step.lookups if lookup not in lookups]
        return cls(columns, tuple(lookups))

    def apply(self, df: DataFrame) -> DataFrame:
        passthrough = {name: name for name in df.columns}
        result = join_lookups(df, self.lookups).selectExpr(
            *to_select_exprs({**passthrough, **self.columns})
        )
        return (
            codegen_boundary(result)
            if len(self.columns) > _MAX_FUSED_COLUMNS
            else result
        )


def apply_steps(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply the steps in order, running shuffle joins first while the DataFrame is still narrow."""
    early_lookups, remaining_steps = _extract_early_lookups(df, steps)
    lookup_columns = [name for lookup in early_lookups for name in lookup.values]
    if early_lookups:
        df = Step({name: name for name in lookup_columns}, tuple(early_lookups)).apply(
            df
        )
    return _apply_remaining_steps(df, remaining_steps, lookup_columns)


def apply_steps_materialized(
    df: DataFrame, steps: Iterable[Step], columns: Sequence[str]
) -> DataFrame:
    """Apply the steps and select `columns`, materializing so that reuse does not repeat a shuffle.

    If all shuffle joins can run first, their narrow output is written and the remaining columns
    are recomputed on each read. Otherwise the final result is checkpointed.
    """
    steps = list(steps)
    early_lookups, remaining_steps = _extract_early_lookups(df, steps)
    broadcast_threshold = BROADCAST_BYTES.of(df.sparkSession)
    if not early_lookups or any(
        lookup.n_bytes > broadcast_threshold
        for step in remaining_steps
        for lookup in step.lookups
    ):
        return checkpoint(apply_steps(df, steps).selectExpr(*columns))
    lookup_columns = [name for lookup in early_lookups for name in lookup.values]
    joined = join_lookups_for_write(df, early_lookups).selectExpr(
        *df.columns, *lookup_columns
    )
    materialized = Folder.for_job(df.sparkSession, None, "joined").write(joined)
    return _apply_remaining_steps(
        materialized, remaining_steps, lookup_columns
    ).selectExpr(*columns)


def _extract_early_lookups(
    df: DataFrame, steps: Iterable[Step]
) -> tuple[list[Lookup], list[Step]]:
    """Return the lookups to join first, and the steps with those lookups removed."""
    steps = list(steps)
    early_lookups = _find_early_shuffle_lookups(df, steps)
    remaining_steps = [
        Step(
            step.columns,
            tuple(lookup for lookup in step.lookups if lookup not in early_lookups),
        )
        for step in steps
    ]
    return early_lookups, remaining_steps


def _apply_remaining_steps(
    df: DataFrame, steps: Sequence[Step], lookup_columns: Sequence[str]
) -> DataFrame:
    for step in steps:
        df = step.apply(df)
    return df.drop(*lookup_columns) if lookup_columns else df


def save_steps(steps: Sequence[Step], folder: Folder) -> None:
    """Write the lookup tables, then the step metadata that references them.

    The metadata pins exact table versions, so an interrupted save leaves the previous one intact.
    """
    lookups = [lookup for step in steps for lookup in step.lookups]
    write_tasks = [
        partial(_save_lookup, lookup, folder / f"lookup_{index:02d}")
        for index, lookup in enumerate(lookups)
    ]
    lookup_metadata = iter(run_concurrently(folder.spark, write_tasks))
    folder.write_record(
        [
            {
                "columns": dict(step.columns),
                "lookups": [next(lookup_metadata) for _ in step.lookups],
            }
            for step in steps
        ]
    )


def load_steps(folder: Folder) -> list[Step]:
    return [
        Step(
            entry["columns"],
            tuple(_load_lookup(metadata, folder) for metadata in entry["lookups"]),
        )
        for entry in folder.read_record()
    ]


def _find_early_shuffle_lookups(df: DataFrame, steps: Sequence[Step]) -> list[Lookup]:
    """Find lookups that are too large to broadcast and safe to join before the first step.

    A conditional lookup (`needed_where`) is included only if it can reuse an unconditional
    lookup's shuffle. It is then joined for all rows.
    """
    lookups = [lookup for step in steps for lookup in step.lookups]
    if not lookups:
        return []
    broadcast_threshold = BROADCAST_BYTES.of(df.sparkSession)
    if all(lookup.n_bytes <= broadcast_threshold for lookup in lookups):
        return []
    name_counts = Counter(
        [*df.columns, *(name for step in steps for name in step.columns)]
    )
    name_counts.update(name for lookup in lookups for name in lookup.values)
    candidates = []
    unmodified_columns = set(df.columns)
    for step in steps:
        for lookup in step.lookups:
            has_unique_names = all(name_counts[name] == 1 for name in lookup.values)
            if (
                lookup.n_bytes > broadcast_threshold
                and has_unique_names
                and {*lookup.keys} <= unmodified_columns
            ):
                candidates.append(lookup)
        unmodified_columns -= {*step.columns}
    shuffle_keys = {lookup.keys for lookup in candidates if lookup.needed_where is None}
    return [lookup for lookup in candidates if lookup.keys in shuffle_keys]


def _save_lookup(lookup: Lookup, folder: Folder) -> dict:
    path = folder.publish(lookup.table.write.format("parquet"))
    return {
        "location": "/".join(path.split("/")[-2:]),
        "schema": to_ddl(dict(lookup.table.dtypes)),
        "keys": lookup.keys,
        "n_keys": lookup.n_keys,
        "n_bytes": lookup.n_bytes,
        "needed_where": lookup.needed_where,
    }


def _load_lookup(metadata: dict, folder: Folder) -> Lookup:
    table = folder.spark.read.schema(metadata["schema"]).parquet(
        (folder / metadata["location"]).path
    )
    size_stats = metadata["n_keys"], metadata["n_bytes"]
    return Lookup(table, tuple(metadata["keys"]), *size_stats, metadata["needed_where"])
