"""Row numbers and running totals for groups of any size.

A window function would process each group in a single task. Range partitioning instead spreads
a large group over many tasks, and only one subtotal per group and partition is sorted across them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.storage.scratch import checkpoint


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Assign consecutive zero-based row numbers within each group.

    `order_by` must be unique within a group, and the `group_by` columns must not be null.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    partitioned_df = _materialize_partition_ids(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _serial")
    )
    subtotal_exprs = {"_subtotal": "count(*)", "_first": "min(_serial)"}
    with_offsets_df = _partition_offsets(
        partitioned_df, group_by, subtotal_exprs
    ).attach(partitioned_df)
    return with_offsets_df.selectExpr(
        *df.columns, f"_offset + _serial - _first AS {name}"
    )


def running_total(
    df: DataFrame,
    weight_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each group's exclusive running total as `weight_before` and its sum as `weight_total`.

    `order_by` must be unique within a group, and the `group_by` columns must not be null.
    """
    partitioned_df = _materialize_partition_ids(
        df.repartitionByRange(*group_by, *order_by)
    )
    with_offsets_df = _partition_offsets(
        partitioned_df, group_by, {"_subtotal": f"sum({weight_col})"}
    ).attach(partitioned_df)
    local_sum = preceding_sum(weight_col, [*group_by, "_partition"], order_by)
    return with_offsets_df.selectExpr(
        *df.columns, f"_offset + {local_sum} AS weight_before", "_total AS weight_total"
    )


def preceding_sum(
    weight_col: str, group_by: Sequence[str], order_by: Sequence[str]
) -> str:
    """Return a window expression summing all preceding rows. Only for groups of bounded size."""
    window = f"PARTITION BY {', '.join(group_by)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    return f"(sum({weight_col}) OVER ({window}) - {weight_col})"


def group_sum(weight_col: str, group_by: Sequence[str], order_by: Sequence[str]) -> str:
    """Return a window expression for the group total that shares a sort with `preceding_sum`."""
    window = f"PARTITION BY {', '.join(group_by)} ORDER BY {', '.join(order_by)}"
    return f"sum({weight_col}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def _materialize_partition_ids(df: DataFrame) -> DataFrame:
    """Checkpoint the rows with their partition IDs, which could change on recomputation."""
    return checkpoint(df.selectExpr("*", "spark_partition_id() AS _partition"))


def _partition_offsets(
    partitioned_df: DataFrame, group_by: Sequence[str], subtotal_exprs: dict[str, str]
) -> Lookup:
    """Return, per group and partition, the sum over preceding partitions and the group total."""
    keys = [*group_by, "_partition"]
    # The window input has one row per group and partition, so even a single global group is small.
    window_keys = group_by or ["_partition < 0"]
    offsets_df = aggregate(partitioned_df, keys, subtotal_exprs).selectExpr(
        "*",
        f"{preceding_sum('_subtotal', window_keys, ['_partition'])} AS _offset",
        f"{group_sum('_subtotal', window_keys, ['_partition'])} AS _total",
    )
    return Lookup.of(offsets_df, keys)
