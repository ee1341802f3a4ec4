"""Data quality checks for input tables: column profiling and key reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from shelfcast.functions.sql import explode_records, is_one_of, literal
from shelfcast.operators.frames import aggregate

_NULL_COUNT = "CAST(NULL AS BIGINT)"
_IS_UNMATCHED = "in_left IS NULL OR in_right IS NULL"

# Aggregates over the result of `match_keys`.
ALIGNMENT_METRICS = {
    "n_matched": "count_if(in_left AND in_right)",
    "n_left_only": "count_if(in_right IS NULL)",
    "n_right_only": "count_if(in_left IS NULL)",
    "first_mismatch": f"min(IF({_IS_UNMATCHED}, row_id, NULL))",
    "aligned": f"count_if({_IS_UNMATCHED}) = 0",
}


def table_shape(rows: DataFrame) -> dict[str, int]:
    return {"n_rows": rows.count(), "n_columns": len(rows.columns)}


def profile_columns(
    rows: DataFrame, known_levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the table shape and per-column null, zero and unknown-level counts in one scan.

    `n_zero` is null for non-numeric columns, and `n_unlisted` for columns not in `known_levels`.
    """
    agg_exprs, records = {"n_rows": "count(*)"}, []
    for field in rows.schema:
        name = field.name
        conditions = {
            "n_missing": f"{name} IS NULL",
            "n_zero": None,
            "n_unlisted": None,
        }
        if isinstance(field.dataType, NumericType):
            conditions["n_zero"] = f"{name} = 0"
        if name in known_levels:
            conditions["n_unlisted"] = f"NOT {is_one_of(name, known_levels[name])}"
        record = {"column_name": literal(name)}
        for metric, condition in conditions.items():
            record[metric] = f"_{metric}_{name}"
            agg_exprs[record[metric]] = (
                f"count_if({condition})" if condition else _NULL_COUNT
            )
        records.append(record)
    return (
        aggregate(rows, [], agg_exprs)
        .selectExpr(
            "n_rows", f"{len(rows.columns)} AS n_columns", explode_records(records)
        )
        .select(
            "column_name", "n_rows", "n_columns", "n_missing", "n_zero", "n_unlisted"
        )
    )


def match_keys(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Full outer join on a unique `row_id`, adding `in_left` and `in_right` (true or null)."""
    flagged_right_df = right_df.selectExpr("*", "true AS in_right")
    return left_df.selectExpr("*", "true AS in_left").join(
        flagged_right_df, "row_id", "full"
    )


def key_alignment(
    left_df: DataFrame, right_df: DataFrame, key: str = "row_id"
) -> DataFrame:
    """Return a one-row summary of the key overlap between two tables with unique keys.

    `first_mismatch` is the lowest unmatched key, and `aligned` is true if all keys match.
    """
    left_df, right_df = (
        df.selectExpr(f"{key} AS row_id") for df in (left_df, right_df)
    )
    return aggregate(match_keys(left_df, right_df), [], ALIGNMENT_METRICS)
