"""Read and write CSV files with a header row, whose records are identified only by position."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.functions.parsing import is_valid_record, null_if_missing
from shelfcast.functions.sql import (
    to_select_exprs,
    is_one_of,
    literal,
    quote_identifier,
)
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ordering import running_total
from shelfcast.sources.tables import null_non_finite, require_columns
from shelfcast.storage.scratch import checkpoint

# RFC 4180 quoting, preserving spaces, backslashes and NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FILE_PATH_COLUMN = "_metadata.file_path"
_BLOCK_KEY = ("_file", "_block")
_ZERO_FRACTION_PATTERN = r"^ *([+-]?[0-9]+)\.0* *$"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits one CSV with a header per partition, named in partition order."""
    return df.write.format("csv").options(**_CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    headers: Mapping[str, str],
    *,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory in file name order, adding a zero-based `position` column.

    `columns` maps column names to types, and `headers` maps them to CSV header names where the two
    differ. Extra columns are ignored. Missing columns, inconsistent headers across files and
    unparseable numbers raise an error.

    Files are split across tasks unless they contain multiline fields, which make record boundaries
    ambiguous. An initial scan detects those files, unless `line_breaks` sets the mode for all files.
    In files with CRLF line endings, Spark reads a CRLF inside a field as LF.
    """
    options = {**_CSV_OPTIONS, "enforceSchema": False}
    header = spark.read.options(**options, multiLine=True).csv(path).columns
    fields = {name: headers.get(name, name) for name in columns}
    require_columns(f"the header of {path}", header, fields.values())
    string_schema = StructType([StructField(name, StringType()) for name in header])

    def read_records(multi_line: bool, file_filter: str = "true") -> DataFrame:
        records_df = (
            spark.read.options(**options, multiLine=multi_line)
            .schema(string_schema)
            .csv(path)
        )
        return records_df.filter(file_filter).selectExpr(
            f"{_FILE_PATH_COLUMN} AS _file",
            "_metadata.file_block_start AS _block",
            "monotonically_increasing_id() AS _serial",
            *to_select_exprs(
                {
                    name: null_if_missing(quote_identifier(field))
                    for name, field in fields.items()
                }
            ),
        )

    if line_breaks is None and (multiline_files := _find_multiline_files(spark, path)):
        is_multiline = is_one_of(_FILE_PATH_COLUMN, multiline_files)
        raw_df = read_records(True, is_multiline).union(
            read_records(False, f"NOT {is_multiline}")
        )
    else:
        raw_df = read_records(bool(line_breaks))
    cast_exprs = {
        name: _strict_cast_expr(name, dtype) for name, dtype in columns.items()
    }
    parsed_df = null_non_finite(
        raw_df.selectExpr(*_BLOCK_KEY, "_serial", *to_select_exprs(cast_exprs))
    )
    checkpointed_df = checkpoint(parsed_df)

    # Generated IDs are consecutive within a file block, so only the blocks need sorting.
    blocks_df = aggregate(
        checkpointed_df, _BLOCK_KEY, {"_records": "count(*)", "_first": "min(_serial)"}
    )
    decoded_df = blocks_df.selectExpr(
        "*", "url_decode(replace(_file, '+', '%2B')) AS _name"
    )
    block_starts_df = running_total(decoded_df, "_records", ["_name", "_block"])
    offsets = Lookup.of(
        block_starts_df.selectExpr(*_BLOCK_KEY, "weight_before - _first AS _shift"),
        _BLOCK_KEY,
    )
    return offsets.attach(checkpointed_df).selectExpr(
        "_serial + _shift AS position", *columns
    )


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Find files with a line that is not a complete CSV record. Only the paths are collected."""
    incomplete_df = spark.read.text(path).filter(
        f"""contains(value, '"') AND NOT {is_valid_record("value")}"""
    )
    return [
        file
        for (file,) in incomplete_df.selectExpr(_FILE_PATH_COLUMN).distinct().collect()
    ]


def _strict_cast_expr(name: str, dtype: str) -> str:
    if dtype == "string":
        return name
    message_expr = f"concat({literal(f'unreadable {name} ')}, {name}, ' in ', _file)"
    error_expr = f"IF({name} IS NULL, NULL, raise_error({message_expr}))"
    # Tools that store nullable integers as floats write values such as "2003.0".
    integer_expr = f"regexp_replace({name}, {literal(_ZERO_FRACTION_PATTERN)}, '$1')"
    return f"coalesce(try_cast({name} AS {dtype}), try_cast({integer_expr} AS {dtype}), {error_expr})"
