"""Expressions for categorical string columns. Comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from shelfcast.functions.sql import literal


def translate(
    value: str, mapping: Mapping[str | int, str | float], otherwise: str = "NULL"
) -> str:
    """Map the value to a literal using `mapping`, falling back to the `otherwise` expression."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END"


def recode(value: str, replacements: Mapping[str, str]) -> str:
    """Replace values that exactly match a key in `replacements`, leaving others unchanged."""
    return translate(value, replacements, otherwise=value)


def ordinal_encode(value: str, levels: Sequence[str]) -> str:
    """Return the zero-based index of the value in `levels`, or null if it is not found."""
    return translate(value, {level: index for index, level in enumerate(levels)})


def indicator(value: str, level: str) -> str:
    """Return 1 if the value equals `level` and 0 otherwise, including for null."""
    return f"CAST({value} <=> {literal(level)} AS INT)"


def category_from_id(identifier: str, length: int = 2) -> str:
    """Extract the category code from the first `length` code points of an identifier."""
    return f"substring({identifier}, 1, {length})"


def cross_key(
    columns: Sequence[str], separator: str = "_", null_value: str = "nan"
) -> str:
    """Concatenate categorical columns into a non-null composite key."""
    key_parts = (
        f"coalesce(CAST({column} AS STRING), {literal(null_value)})"
        for column in columns
    )
    return f"concat_ws({literal(separator)}, {', '.join(key_parts)})"


def dense_flags(cardinalities: Mapping[str, int], data_type: str = "INT") -> str:
    """One-hot encode several category indexes into a single dense array.

    `cardinalities` maps each index expression to its number of levels. The first level is dropped,
    so index 0 and null both encode as all zeros.
    """
    zero = f"CAST(0 AS {data_type})"
    one = f"CAST(1 AS {data_type})"
    subarrays = [f"array_repeat({zero}, 0)"]
    for index, n_levels in cardinalities.items():
        index_or_zero = f"coalesce({index}, 0)"
        subarrays.append(f"array_repeat({zero}, {index_or_zero} - 1)")
        subarrays.append(f"array_repeat({one}, least({index_or_zero}, 1))")
        subarrays.append(f"array_repeat({zero}, {n_levels - 1} - {index_or_zero})")
    return f"concat({', '.join(subarrays)})"
