"""Cleaning and type conversion for string columns. None of these operators shuffles rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featuretable.functions.dates import DATE_LAYOUTS, DateLayout, parse_date
from featuretable.functions.expressions import column, is_in_list, quoted
from featuretable.functions.headers import match_names
from featuretable.functions.numbers import parse_number
from featuretable.functions.text import (
    PLACEHOLDERS,
    clean_text,
    null_if_missing,
    recode,
    title_case,
)
from featuretable.operators.schema import columns_of_type

# Column name tokens that identify candidate date columns.
DATE_COLUMN_PATTERNS = ("date|survey|start|end",)

_CASE_CONVERTERS = {"upper": lambda name: F.upper(quoted(name)), "title": title_case}


def _replace(
    df: DataFrame, columns: Iterable[str], build_expr: Callable[[str], Column]
) -> DataFrame:
    return df.withColumns({name: build_expr(name) for name in columns})


def nullify_missing_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace missing-value markers such as ``N/A`` with null, by default in every string column."""
    return _replace(
        df,
        columns_of_type(df, StringType) if columns is None else columns,
        null_if_missing,
    )


def clean_text_columns(
    df: DataFrame, columns: Iterable[str], placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Normalize Unicode forms, whitespace and quotes, and replace placeholders with null. Case is preserved."""
    return _replace(df, columns, lambda name: clean_text(name, placeholders))


def standardize_labels(
    df: DataFrame,
    columns: Sequence[str],
    case: str | None = None,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert cleaned labels to ``"upper"`` or ``"title"`` case, then recode exact matches using ``mapping``."""
    cased_df = _replace(df, columns, _CASE_CONVERTERS[case]) if case else df
    return (
        _replace(cased_df, columns, lambda name: recode(name, mapping))
        if mapping
        else cased_df
    )


def validate_codes(
    df: DataFrame, columns: Sequence[str], allowed_codes: Iterable[str]
) -> DataFrame:
    """Clean and uppercase codes, replacing those not in ``allowed_codes`` with null."""
    allowed_codes = tuple(allowed_codes)
    normalized_df = standardize_labels(
        clean_text_columns(df, columns), columns, "upper"
    )
    return _replace(
        normalized_df,
        columns,
        lambda name: F.when(is_in_list(name, allowed_codes), column(name)),
    )


def parse_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as doubles; unparseable values become null."""
    return _replace(df, columns, parse_number)


def parse_dates(
    df: DataFrame, columns: Iterable[str], layouts: Sequence[DateLayout] = DATE_LAYOUTS
) -> DataFrame:
    """Parse string columns as timestamps; unparseable values become null."""
    return _replace(df, columns, lambda name: parse_date(name, layouts))


def infer_date_columns(
    df: DataFrame, patterns: Sequence[str] = DATE_COLUMN_PATTERNS
) -> DataFrame:
    """Convert string columns with date-like names to timestamps if any value parses. Inference takes one scan."""
    candidates = match_names(columns_of_type(df, StringType), patterns)
    if not candidates:
        return df
    parsed_counts = df.agg(*(F.count(parse_date(name)) for name in candidates)).first()
    return parse_dates(
        df, [name for name, count in zip(candidates, parsed_counts) if count]
    )
