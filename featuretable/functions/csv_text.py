"""Parsing of CSV text stored in a column.

``from_csv`` parses one record with a fixed schema, whereas these expressions handle files with differing headers.
They follow RFC 4180: records end in LF or CRLF, and a quoted field may contain commas, doubled quotes and line breaks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuretable.functions.expressions import column, literal, quoted

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_PART = r'(?:"[^"]*(?:""[^"]*)*+")?+'
_FIELD_PATTERN = _QUOTED_PART + r"[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*+"
_RECORD_PATTERN = (
    rf"(?!\r?\n|\z|\A{_BYTE_ORDER_MARK}){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_FIELD_BEFORE_COMMA_PATTERN = rf"({_QUOTED_PART}[^,]*),"


def _raw_fields_sql(record_sql: str) -> str:
    return f"regexp_extract_all({record_sql} || ',', {literal(_FIELD_BEFORE_COMMA_PATTERN)}, 1)"


def split_records(name: str) -> Column:
    """Split file contents into records, keeping the header and quotes. Empty lines and a byte order mark are skipped."""
    return F.expr(f"regexp_extract_all({quoted(name)}, {literal(_RECORD_PATTERN)}, 0)")


def extract_first_record(name: str) -> Column:
    """Return the first record of :func:`split_records`, or null, without splitting the rest of the file."""
    return F.expr(f"regexp_substr({quoted(name)}, {literal(_RECORD_PATTERN)})")


def split_fields(name: str) -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged."""
    record_sql = quoted(name)
    unquote_sql = """IF(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return F.expr(
        f"""
        IF(contains({record_sql}, '"'), transform({_raw_fields_sql(record_sql)}, cell -> {unquote_sql}), split({record_sql}, ','))"""
    )


def has_wider_record(name: str, max_fields: Column) -> Column:
    """Check whether any record in a file has more than ``max_fields`` fields, in one pass and without splitting."""
    prefix = rf"\A{_BYTE_ORDER_MARK}?+(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,"
    suffix = r"}+(?:\r?\n|\z))*+\z"
    valid_file_pattern = F.concat(
        F.lit(prefix), (max_fields - 1).cast("string"), F.lit(suffix)
    )
    return ~F.regexp_like(column(name), valid_file_pattern)
