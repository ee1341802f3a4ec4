"""Schema inference for raw CSV files: column names from headers, types from all records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.parsing import (
    is_valid_record,
    null_if_missing,
    parse_field,
    split_record,
)
from shelfcast.functions.sql import literal
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup


def parse_csv_fields(lines_df: DataFrame) -> DataFrame:
    """Parse each file's header (line 0) and records into `fields`, padded to the header width.

    Missing values in records become null. Empty or malformed lines, repeated headers, lines with
    extra fields and files without a valid header are dropped. `lines_df` must be deduplicated.
    """
    valid_df = lines_df.filter(f"line_text != '' AND {is_valid_record('line_text')}")
    tokenized_df = valid_df.selectExpr(
        "*", f"explode(array({split_record('line_text')})) AS fields"
    )
    headers_df = tokenized_df.filter("line_no = 0").selectExpr(
        "file_name", "line_text AS header", "size(fields) AS width"
    )
    joined_df = Lookup.of(headers_df, ["file_name"]).attach(tokenized_df)
    padded_expr = (
        f"transform(sequence(0, width - 1), i -> {null_if_missing('get(fields, i)')})"
    )
    filtered_df = joined_df.filter(
        "size(fields) <= width AND (line_no = 0 OR line_text != header)"
    )
    return filtered_df.selectExpr(
        "file_name", "line_no", f"IF(line_no = 0, fields, {padded_expr}) AS fields"
    )


def infer_types(parsed_df: DataFrame) -> DataFrame:
    """Return the name, inferred type, counts and numeric range of each column in each file.

    `parsed_df` is the output of `parse_csv_fields`. A column is 'string' if any value is not a
    finite number or there are no records, 'bigint' if all values are non-null 64-bit integers,
    and 'double' otherwise.
    """
    fields_df = parsed_df.selectExpr(
        "file_name",
        "line_no != 0 AS is_value",
        "posexplode(fields) AS (column_index, field)",
    ).selectExpr("*", f"IF(is_value, {parse_field('field', 'double')}, NULL) AS number")
    stats_df = aggregate(
        fields_df,
        ["file_name", "column_index"],
        {
            "n_records": "count_if(is_value)",
            "n_missing": "count_if(field IS NULL)",
            "n_text": "count_if(is_value AND field IS NOT NULL) - count(number)",
            "n_whole": f"count_if(is_value AND {parse_field('field', 'bigint')} IS NOT NULL)",
            "lowest": "min(number)",
            "highest": "max(number)",
        },
    )
    names_df = fields_df.filter("NOT is_value").select(
        "file_name", "column_index", "field"
    )
    is_string = "n_text > 0 OR n_records = 0"
    return stats_df.join(names_df, ["file_name", "column_index"]).selectExpr(
        "file_name",
        "column_index",
        "field AS column_name",
        f"IF({is_string}, 'string', IF(n_whole = n_records, 'bigint', 'double')) AS inferred_type",
        "n_records",
        "n_missing",
        "n_text",
        f"IF({is_string}, NULL, lowest) AS min_value",
        f"IF({is_string}, NULL, highest) AS max_value",
    )


def cast_records(
    parsed_df: DataFrame, types_df: DataFrame, file_name: str
) -> DataFrame:
    """Return one file's records as `line_no` followed by its columns cast to the inferred types."""
    file_filter = f"file_name = {literal(file_name)}"
    columns = types_df.filter(file_filter).orderBy("column_index").collect()
    cast_exprs = [
        parse_field(f"fields[{column.column_index}]", column.inferred_type)
        for column in columns
    ]
    records_df = parsed_df.filter(f"{file_filter} AND line_no != 0").selectExpr(
        "line_no", *cast_exprs
    )
    return records_df.toDF("line_no", *(column.column_name for column in columns))
