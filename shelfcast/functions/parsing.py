"""Strict CSV parsing. Spark's built-in casts and `from_csv` are too permissive for validation."""

from __future__ import annotations

from shelfcast.functions.numeric import finite_or_null
from shelfcast.functions.sql import is_one_of, literal
from shelfcast.schema import MISSING_MARKERS

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_valid_record(line: str) -> str:
    """Check whether the line is a single complete RFC 4180 record."""
    return f"regexp_like({line}, {literal(_RECORD)})"


def split_record(line: str) -> str:
    """Split a valid CSV record into an array of unquoted fields."""
    fields = f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD}),')}, 1)"
    unquoted = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    has_quotes = f"""contains({line}, '"')"""
    return f"IF({has_quotes}, transform({fields}, f -> {unquoted}), split({line}, ','))"


def null_if_missing(field: str) -> str:
    """Replace the field with null if it exactly matches a missing-value marker."""
    return f"IF({is_one_of(field, MISSING_MARKERS)}, NULL, {field})"


def parse_field(field: str, data_type: str) -> str:
    """Parse a field as the given SQL type, returning null for malformed or non-finite numbers.

    Numbers may be signed and padded with spaces, and a double may have an exponent.
    """
    if data_type == "string":
        return field
    number = f"try_cast({field} AS {data_type})"
    pattern, value = (
        (_DECIMAL, finite_or_null(number))
        if data_type == "double"
        else (_INTEGER, number)
    )
    return f"IF(regexp_like({field}, {literal(pattern)}), {value}, NULL)"
