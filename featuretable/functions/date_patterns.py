"""Parsing of custom date formats, specified as patterns such as ``yyyy/MM/dd`` or ``MMM d, yyyy``.

Spark's built-in parser depends on the session time zone and raises errors on some values that almost match, so
patterns are compiled to regular expressions instead.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuretable.functions.expressions import column, literal, quoted, string_array_sql

_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]

# Regex for each supported format specifier.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMMM": f"(?i:{'|'.join(_MONTHS)})",
    "MMM": f"(?i:{'|'.join(_SHORT_MONTHS)})",
    **{2 * letter: r"\d\d" for letter in "MdHms"},
    **{letter: r"\d\d?" for letter in "MdHms"},
}
_TOKEN_PATTERN = re.compile(r"'([^']+)'|([A-Za-z])\2*|.")


def compile_pattern(pattern: str) -> tuple[str, list[str]]:
    """Return a regex with one capture group per date field, and the list of fields. Literal letters must be quoted."""
    parts, fields = [], []
    for token in _TOKEN_PATTERN.finditer(pattern):
        if token[2]:
            fields.append(token[0])
        parts.append(
            f"({_FIELD_PATTERNS.get(token[0])})"
            if token[2]
            else re.escape(token[1] or token[0])
        )
    letters = [field[0] for field in fields]
    if (
        not set(fields) <= _FIELD_PATTERNS.keys()
        or not set("yMd") <= set(letters)
        or len(set(letters)) < len(letters)
    ):
        raise ValueError(
            f"The date layout {pattern!r} needs one year, month and day; it may use {' '.join(_FIELD_PATTERNS)}."
        )
    return rf"\A *{''.join(parts)} *\z", fields


def _get_token_width(token: re.Match) -> int | None:
    """Return the number of characters a pattern token matches, or None if it is variable-width."""
    if token[2] and (len(token[0]) == 1 or token[0] == "MMMM"):
        return None
    return len(token[1] or token[0])


def _extract_fields_sql(name: str, pattern: str) -> Iterator[str]:
    """Yield SQL that extracts each field from a matching value, by offset where possible and otherwise by regex."""
    tokens = list(_TOKEN_PATTERN.finditer(pattern))
    trimmed_sql = f"trim({quoted(name)})"
    widths = list(map(_get_token_width, tokens))
    unquoted_pattern = "".join(token[1] or token[0] for token in tokens)
    for group, index in enumerate(
        (index for index, token in enumerate(tokens) if token[2]), 1
    ):
        prefix_len, suffix_len = (
            None if None in side else sum(side)
            for side in (widths[:index], widths[index + 1 :])
        )
        width = widths[index]
        if [prefix_len, width, suffix_len].count(
            None
        ) > 1 or unquoted_pattern != unquoted_pattern.strip(" "):
            yield f"regexp_extract({quoted(name)}, {literal(compile_pattern(pattern)[0])}, {group})"
        elif prefix_len is None:
            yield f"substr({trimmed_sql}, {-width - suffix_len}, {width})"
        else:
            yield f"substr({trimmed_sql}, {prefix_len + 1}, {width or f'length({trimmed_sql}) - {prefix_len + suffix_len}'})"


def _read(name: str, pattern: str) -> Column:
    """Parse a column with one pattern. A single cast keeps Spark's generated code small enough for the JVM to compile."""
    regex, fields = compile_pattern(pattern)
    components = {}
    for field, field_sql in zip(fields, _extract_fields_sql(name, pattern)):
        month_sql = f"string(array_position({string_array_sql(_SHORT_MONTHS)}, lower(left({field_sql}, 3))))"
        components[field[0]] = month_sql if field.startswith("MMM") else field_sql
    iso_sql = f"concat_ws('-', {components['y']}, {components['M']}, {components['d']})"
    if components.keys() & set("Hm"):
        iso_sql = f"concat({iso_sql}, ' ', {components.get('H', literal('0'))}, ':', {components.get('m', literal('0'))})"
    timestamp_sql = f"try_cast({iso_sql} AS TIMESTAMP_NTZ)"
    if "s" in components:
        # A leap second rolls over to the start of the next minute.
        timestamp_sql += (
            f" + get(sequence(0, 60), int({components['s']})) * INTERVAL 1 SECOND"
        )
    return F.when(column(name).rlike(regex), F.expr(timestamp_sql))


def parse_date_by_patterns(name: str, patterns: Sequence[str]) -> Column:
    """Parse a column as ``TIMESTAMP_NTZ`` using the first pattern that yields a valid date, or null if none does."""
    return F.coalesce(
        *(_read(name, pattern) for pattern in patterns),
        F.lit(None).cast("timestamp_ntz"),
    )


def normalize_date_string(name: str, patterns: Sequence[str]) -> Column:
    """Reformat valid dates matching any of the patterns as ``yyyy-MM-dd HH:mm:ss``. Other values are unchanged."""
    return F.coalesce(
        parse_date_by_patterns(name, patterns).cast("string"), column(name)
    )
