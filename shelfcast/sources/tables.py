"""Read Parquet input tables and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.numeric import finite_or_null
from shelfcast.functions.sql import to_select_exprs
from shelfcast.schema import TABLE_SCHEMAS
from shelfcast.session import run_concurrently


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its schema."""


def require_columns(
    input_name: str, present: Iterable[str], required: Iterable[str]
) -> None:
    available = set(present)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {', '.join(missing)}"
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the path to `<name>.parquet`, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the named table's columns in schema order and cast them to their declared types."""
    require_columns(name, df.columns, TABLE_SCHEMAS[name])
    cast_exprs = {
        column: f"CAST({column} AS {dtype})"
        for column, dtype in TABLE_SCHEMAS[name].items()
    }
    return df.selectExpr(*to_select_exprs(cast_exprs))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its schema without cleaning its values."""
    return conform_to_schema(spark.read.parquet(table_path(data_dir, name)), name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, replacing NaN and infinite values with null."""
    return null_non_finite(read_raw_table(spark, data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Call `read_table` for several tables, listing files and validating schemas concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null so they do not propagate through aggregates."""
    exprs = {
        name: finite_or_null(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    }
    return df.selectExpr(*to_select_exprs(exprs))
