"""Column name normalization and pattern-based column matching.

A table has a single header that is known at planning time, whereas in an archive the header is data and varies by
row. Each rule is therefore implemented both as a Python function over names and as a column expression over an array
of names. Patterns must use regex syntax that behaves the same in Python and Java.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuretable.functions.expressions import literal, quoted


@dataclass(frozen=True)
class ColumnRole:
    """A logical column that a job needs from an extract, such as its date or amount.

    ``patterns`` are tried in priority order. The leftmost unassigned column that matches is assigned the role and
    renamed to ``column``. An extract with no match for a ``required`` role contributes no rows.
    """

    name: str
    column: str
    patterns: tuple[str, ...]
    required: bool = False


def named(name: str) -> str:
    """Build a regex that matches this exact name."""
    return f"^{re.escape(name)}$"


def build_contains_all_pattern(*tokens: str) -> str:
    """Build a regex that matches names containing all the tokens, in any order."""
    return "^" + "".join(f"(?=.*{re.escape(token)})" for token in tokens)


def exact_role(name: str) -> ColumnRole:
    """Create a role that only matches the column with this exact name."""
    return ColumnRole(name, name, (named(name),))


def normalize_name(name: str) -> str:
    """Snake-case a header: ``County/Parish`` gives ``county_parish``."""
    return "_".join(re.findall(r"[^\W_]+", name)).lower()


def normalize_names_column(header_col: str) -> Column:
    """Apply :func:`normalize_name` to each element of an array column."""
    word_pattern = literal(r"[\p{L}\p{N}]+")
    return F.expr(
        f"transform({quoted(header_col)}, name -> lower(array_join(regexp_extract_all(name, {word_pattern}, 0), '_')))"
    )


def _filter_names_sql(names_col: str, pattern: str) -> str:
    return f"filter({quoted(names_col)}, name -> name RLIKE {literal(pattern)})"


def match_names(names: Sequence[str], patterns: Sequence[str]) -> list[str]:
    """Return all names matching the first pattern that has any matches."""
    matches = (
        [name for name in names if re.search(pattern, name)] for pattern in patterns
    )
    return next(filter(None, matches), [])


def match_names_column(names_col: str, patterns: Sequence[str]) -> Column:
    """Apply :func:`match_names` to an array column."""
    matches_sql = ", ".join(
        _filter_names_sql(names_col, pattern) for pattern in patterns
    )
    return F.expr(
        f"coalesce(get(filter(array({matches_sql}), found -> size(found) > 0), 0), array())"
    )


def resolve_roles(
    names: Sequence[str],
    roles: Sequence[ColumnRole],
    overrides: Mapping[str, str] | None = None,
) -> dict[str, str | None]:
    """Map each role to its matching column name, or None. ``overrides`` take precedence over pattern matching."""
    assignments: dict[str, str | None] = dict(overrides or {})
    for role_name, name in assignments.items():
        if name not in names or all(role.name != role_name for role in roles):
            raise ValueError(
                f"Cannot give role {role_name!r} to column {name!r}: there is no such role or column."
            )
    for role in roles:
        unassigned = [name for name in names if name not in assignments.values()]
        assignments.setdefault(
            role.name, next(iter(match_names(unassigned, role.patterns)), None)
        )
    return {role.name: assignments[role.name] for role in roles}


def resolve_roles_column(names_col: str, roles: Sequence[ColumnRole]) -> Column:
    """Apply :func:`resolve_roles` to an array column, returning a map from role to column name."""
    candidates = (
        f"concat({', '.join(_filter_names_sql(names_col, pattern) for pattern in role.patterns)})"
        for role in roles
    )
    assignments_sql = f"""aggregate(
        array({", ".join(candidates)}),
        CAST(array() AS ARRAY<STRING>),
        (taken, ranked) -> concat(taken, array(get(array_except(ranked, taken), 0))))"""
    return F.expr(
        f"map_from_arrays(array({', '.join(literal(role.name) for role in roles)}), {assignments_sql})"
    )
