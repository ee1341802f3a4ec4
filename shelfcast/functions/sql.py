"""Helpers for building SQL literals and other SQL fragments."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal. Floats round-trip exactly; None becomes a null double."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so it can contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def double_array(values: Iterable[str]) -> str:
    """Build an array expression with each value cast to double."""
    return array(f"CAST({value} AS DOUBLE)" for value in values)


def is_one_of(value: str, options: Iterable[str | float]) -> str:
    in_list = ", ".join(map(literal, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def all_not_null(values: Iterable[str]) -> str:
    """Build a predicate that is true when all values are non-null."""
    return " AND ".join(f"{value} IS NOT NULL" for value in values) or "true"


def to_select_exprs(columns: Mapping[str, str]) -> list[str]:
    """Build `selectExpr` arguments from a mapping of output column names to expressions.

    Pass-through columns are not aliased: the cost of Spark's constraint propagation doubles with
    each aliased column in a wide expression, and a few dozen are enough to run out of memory.
    """
    return [
        name if expr == name else f"{expr} AS {name}" for name, expr in columns.items()
    ]


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into one output row per record of named expressions."""
    structs = (f"struct({', '.join(to_select_exprs(record))})" for record in records)
    return f"inline({array(structs)})"
