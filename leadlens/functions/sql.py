"""Helpers for safely embedding identifiers and literals in SQL strings.

Per-column expressions are generated as SQL because parsing an expression takes one JVM call,
while building the equivalent tree of `Column` objects takes dozens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quotes, backslashes and control characters, and "$", which starts a variable substitution.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x1f'\\$]")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: object) -> str:
    """Format None, a boolean, a number, a string, or a list or tuple of these as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"({value}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return f"({value})"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"No SQL literal for {type(value).__name__}.")


def number_array(values: Sequence[int] | Sequence[float]) -> str:
    """Build a constant array of one or more numbers. Unlike `literal`, it is fast to plan at any length."""
    dtype = "bigint" if isinstance(values[0], int) else "double"
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<{dtype}>)"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build an IN predicate over the non-null `choices`; false if there are none."""
    literals = ", ".join(literal(choice) for choice in choices if choice is not None)
    return f"({value} IN ({literals}))" if literals else "false"


def window_clause(
    partition_by: Iterable[str], order_by: Iterable[str] = (), frame: str = ""
) -> str:
    """Build an OVER clause from partition columns, ordering expressions and an optional frame."""
    clauses = [
        ("PARTITION BY", column_list(partition_by)),
        ("ORDER BY", ", ".join(order_by)),
        ("", frame),
    ]
    return (
        "OVER (" + " ".join(f"{keyword} {sql}" for keyword, sql in clauses if sql) + ")"
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, aliased by their keyword argument names."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def stack_expr(values: Mapping[str | int, Iterable[str]], *aliases: str) -> str:
    """Build a `stack` expression that emits one (key, *expressions) row per entry, with columns named by `aliases`."""
    args = ", ".join(", ".join([literal(key), *row]) for key, row in values.items())
    return f"stack({len(values)}, {args}) AS ({column_list(aliases)})"
