"""Fixed-width numeric entity keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuretable.functions.expressions import literal, quoted

KEY_WIDTH = 6


def _is_canonical_sql(col_sql: str, width: int) -> str:
    pattern = rf"\A\d{{{width}}}\z"
    return f"{col_sql} RLIKE {literal(pattern)}"


def is_canonical_key(name: str, width: int = KEY_WIDTH) -> Column:
    """Check whether the value is exactly ``width`` digits. False for null."""
    return F.expr(f"coalesce({_is_canonical_sql(quoted(name), width)}, false)")


def normalize_key(name: str, width: int = KEY_WIDTH) -> Column:
    """Extract the first digit sequence, keep its last ``width`` digits and zero-pad it. Null if there are no digits.

    This repairs keys reformatted by spreadsheets: ``15009``, ``15009.0`` and ``CCN 015009`` all become ``015009``.
    """
    col_sql = quoted(name)
    digits_pattern = rf"\d{{1,{width}}}(?!\d)"
    return F.expr(f"""
        CASE WHEN {_is_canonical_sql(col_sql, width)} THEN {col_sql}
             WHEN {col_sql} RLIKE '[0-9]' THEN lpad(regexp_extract({col_sql}, {literal(digits_pattern)}, 0), {width}, '0')
        END""")
