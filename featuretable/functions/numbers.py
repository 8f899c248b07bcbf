"""Number parsing and null-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuretable.functions.expressions import column, literal, quoted

# Thousands separators, currency and percent signs are stripped before parsing, so 12% parses as 12.
FORMATTING_CHARS = ",$%"

_PLAIN_NUMBER_PATTERN = r"\A\d{1,30}+\.?+\d{0,30}+\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_number(name: str) -> Column:
    """Parse a finite decimal such as ``$1,200.50`` or ``1e3`` as a double, returning null for anything else.

    A plain cast would also accept ``1d``, ``0x1p3``, ``inf`` and ``NaN``, and the last two would corrupt averages.
    """
    col_sql = quoted(name)
    stripped_sql = f"translate({col_sql}, {literal(FORMATTING_CHARS)}, '')"
    return F.expr(f"""
        CASE WHEN {col_sql} RLIKE {literal(_PLAIN_NUMBER_PATTERN)} THEN double({col_sql})
             WHEN {stripped_sql} RLIKE {literal(_NUMBER_PATTERN)}
             THEN CASE WHEN abs(double({stripped_sql})) < double('Infinity') THEN double({stripped_sql}) + 0D END
        END""")


def negate_where(condition: Column, name: str) -> Column:
    """Negate the column where ``condition`` is true. Zero stays 0 rather than becoming -0."""
    value = column(name)
    return F.when(condition, 0.0 - value).otherwise(value)


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp values to ``[lower, upper]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def rate_per_exposure(total: str, exposure: str, per: float) -> Column:
    """Return ``total`` for every ``per`` units of ``exposure``, or null if the exposure is zero or null."""
    return F.try_divide(column(total), column(exposure)) * per


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or null if the standard deviation is zero or any operand is null."""
    return F.try_divide(value - mean, stddev)
