"""Connected components via the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.storage.scratch import checkpoint_with_count, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    `edges` has columns `low` and `high`, with low < high. Root nodes have no output row. Each
    iteration roughly halves path lengths and never increases the edge count. Neighbours are only
    combined through a `min` aggregation and a salted lookup, so nodes may have any degree.
    """
    edges, n_changed = checkpoint_with_count(edges.select("low", "high").distinct())
    while n_changed:
        large_star_df = _with_min_neighbour(edges, "low").selectExpr(
            "coalesce(lowest, low) AS low", "high", "lowest IS NOT NULL AS moved"
        )
        small_star_df = _with_min_neighbour(large_star_df, "high").selectExpr(
            "lowest AS low",
            "IF(low = lowest, high, low) AS high",
            "moved OR low != lowest AS moved",
        )
        checkpointed_df, metrics = checkpoint_with_metrics(
            aggregate(small_star_df, ["low", "high"], {"moved": "bool_or(moved)"}),
            {"n_moved": "count_if(moved)"},
        )
        edges = checkpointed_df.drop("moved")
        n_changed = metrics["n_moved"]
    return edges.selectExpr("high AS node", "low AS root")


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add `lowest`, the smallest neighbour of `node_col` with a lower id, or null if none."""
    neighbours_df = edges.selectExpr(f"high AS {node_col}", "low AS neighbour")
    return Lookup.of_groups(
        neighbours_df, [node_col], {"lowest": "min(neighbour)"}
    ).attach(edges)
