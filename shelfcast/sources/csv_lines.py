"""Validate raw CSV lines provided as (file_name, line_no, line_text) rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shelfcast.functions.categorical import translate
from shelfcast.functions.parsing import (
    is_valid_record,
    null_if_missing,
    parse_field,
    split_record,
)
from shelfcast.functions.sql import to_select_exprs, is_one_of
from shelfcast.operators.frames import repartition_if_small
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.splits import IS_TRAIN
from shelfcast.schema import (
    CSV_HEADERS,
    LABELLED_LISTING_SCHEMA,
    LISTING_SCHEMA,
    TEST,
    TRAIN,
)
from shelfcast.storage.scratch import checkpoint

LINE_KEY = ("file_name", "line_no")
RECORD_COLUMNS = (*LINE_KEY, "split", *LABELLED_LISTING_SCHEMA)
QUARANTINE_COLUMNS = (*LINE_KEY, "reason", "line_text")

_SPLIT_BY_HEADER = {
    ",".join(CSV_HEADERS[name] for name in LISTING_SCHEMA): TEST,
    ",".join(CSV_HEADERS[name] for name in LABELLED_LISTING_SCHEMA): TRAIN,
}


def find_valid_headers(lines_df: DataFrame) -> DataFrame:
    """Return (file_name, split) for files whose line 0 exactly matches the train or test header."""
    headers_df = lines_df.filter(
        f"line_no = 0 AND {is_one_of('line_text', _SPLIT_BY_HEADER)}"
    )
    split_expr = translate("line_text", _SPLIT_BY_HEADER)
    return headers_df.selectExpr("file_name", f"{split_expr} AS split").distinct()


def validate_deliveries(
    lines_df: DataFrame, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Deduplicate and validate lines, then checkpoint the results along with `extra_columns`.

    `line_text` is retained only for invalid lines.
    """
    validated_df = validate_lines(
        repartition_if_small(lines_df, *LINE_KEY).distinct(),
        find_valid_headers(lines_df),
    )
    text_expr = "IF(reason IS NULL, NULL, line_text) AS line_text"
    return checkpoint(
        validated_df.selectExpr(
            *LINE_KEY, "is_record", "reason", text_expr, *extra_columns
        )
    )


def validate_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Add the file's `split`, `is_record`, typed fields and any rejection `reason` to each line.

    `reason` is the first failed check: 'header' (the file has no valid header), 'quoting',
    'extra_fields' or 'number'. Empty lines and valid headers count as neither errors nor records.
    Checkpoint or cache the result before filtering, or predicate pushdown will reparse each line.
    """
    joined_df = Lookup.of(headers_df, ["file_name"]).attach(lines_df)
    is_parseable = f"split IS NOT NULL AND {is_valid_record('line_text')}"
    tokenized_df = joined_df.selectExpr(
        "*", f"IF({is_parseable}, {split_record('line_text')}, NULL) AS _fields"
    )
    raw_exprs = {
        f"_{name}": null_if_missing(f"get(_fields, {index})")
        for index, name in enumerate(LABELLED_LISTING_SCHEMA)
    }
    cast_exprs = {
        name: parse_field(f"_{name}", dtype)
        for name, dtype in LABELLED_LISTING_SCHEMA.items()
    }
    has_invalid_number = " OR ".join(
        f"(_{name} IS NOT NULL AND {name} IS NULL)"
        for name, dtype in LABELLED_LISTING_SCHEMA.items()
        if dtype != "string"
    )
    is_skipped = "(line_text = '' OR (line_no = 0 AND split IS NOT NULL))"
    reason_expr = f"""
        CASE
          WHEN {is_skipped} THEN NULL
          WHEN split IS NULL THEN 'header'
          WHEN _fields IS NULL THEN 'quoting'
          WHEN size(_fields) > {len(LISTING_SCHEMA)} + IF({IS_TRAIN}, 1, 0) THEN 'extra_fields'
          WHEN {has_invalid_number} THEN 'number'
        END"""
    return (
        tokenized_df.selectExpr("*", *to_select_exprs(raw_exprs))
        .selectExpr("*", *to_select_exprs(cast_exprs))
        .selectExpr(
            *joined_df.columns, *LABELLED_LISTING_SCHEMA, f"{reason_expr} AS reason"
        )
        .selectExpr("*", f"reason IS NULL AND NOT {is_skipped} AS is_record")
    )
