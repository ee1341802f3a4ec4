"""Small DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.sql import to_select_exprs, explode_records, literal
from shelfcast.schema import to_ddl

_PARTITION_COUNT_UPPER_BOUND = 2**24


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local values, such as coefficients, without a Python worker."""
    schema = StructType.fromDDL(to_ddl(column_types))
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def aggregate(
    df: DataFrame, by: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute the named aggregate expressions for each `by` group, including null keys."""
    return df.groupBy(*map(expr, by)).agg(*map(expr, to_select_exprs(agg_exprs)))


def unpivot_levels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into (column_name, level) rows, passing through the `keep` columns.

    Grouping the result gives the statistics of many key columns from one scan and one shuffle.
    """
    levels = [
        {"column_name": literal(column), "level": f"CAST({column} AS STRING)"}
        for column in columns
    ]
    return df.selectExpr(explode_records(levels), *keep)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` if the partition count is at most half the number of cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > cores else df.repartition(cores, *keys)


def codegen_boundary(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or partitions.

    Spark fuses joins and projections into one method, and the JVM interprets methods over 8,000
    bytes instead of compiling them, at less than half the speed. A no-op coalesce ends the fusion.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
