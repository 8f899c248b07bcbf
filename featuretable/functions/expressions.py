"""Helpers for building Spark SQL expressions with safely escaped column names and literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL, so that dots and spaces in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a reference to the column with this exact name."""
    return F.col(quoted(name))


def literal(text: str) -> str:
    """Return ``text`` as a Spark SQL string literal, escaped to prevent variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def string_array_sql(values: Iterable[str]) -> str:
    """Build SQL for a possibly empty array of strings."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def in_list_sql(expression: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate that tests ``expression`` against a possibly empty list of strings."""
    values_sql = ", ".join(literal(value) for value in sorted(values))
    return f"({expression} IN ({values_sql}))" if values_sql else "false"


def is_in_list(name: str, values: Iterable[str]) -> Column:
    """Check whether the column exactly matches one of ``values``."""
    return F.expr(in_list_sql(quoted(name), values))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, so that downstream filters reuse its result.

    Spark pushes a filter below a projection by inlining the projected expression, which would re-parse the input once
    per reference. Filters are not pushed into generators, so the value is exploded from a single-element array.
    """
    return F.explode(F.array(value))
