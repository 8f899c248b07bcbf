"""Parsing of yes/no flags and letter grades."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuretable.functions.expressions import literal, in_list_sql, quoted

# Uppercase values that are parsed as true.
TRUE_VALUES = ("Y", "YES", "TRUE", "1")


def parse_flag(name: str, true_values: Iterable[str] = TRUE_VALUES) -> Column:
    """Return 1 if the uppercased, untrimmed value is in ``true_values``, otherwise 0 (including for null)."""
    return F.expr(f"IF({in_list_sql(f'upper({quoted(name)})', true_values)}, 1, 0)")


def extract_first_letter(name: str, letters: Iterable[str]) -> Column:
    """Return the first character of the uppercased value that is one of the uppercase ``letters``, or null."""
    col_sql, letters = quoted(name), tuple(letters)
    pattern = literal(f"[{''.join(letters)}]")
    return F.expr(
        f"CASE WHEN {in_list_sql(col_sql, letters)} THEN {col_sql} ELSE regexp_substr(upper({col_sql}), {pattern}) END"
    )


def map_code_to_weight(name: str, weights: Mapping[str, float]) -> Column:
    """Map each code to its weight as a double. Null and unknown codes map to 0."""
    branches = " ".join(
        f"WHEN {literal(code)} THEN {float(weight)!r}D"
        for code, weight in weights.items()
    )
    return F.expr(f"CASE {quoted(name)} {branches} ELSE 0D END")
