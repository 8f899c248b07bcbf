"""Cleaning of free text and category labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuretable.functions.expressions import literal, in_list_sql, quoted

# Missing-value markers written by spreadsheets and statistics tools.
NULL_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Manually entered placeholders for missing text. Matched case-sensitively after cleaning.
PLACEHOLDERS = ("", "-", "--", ".", "n/a", "na", "nan", "none", "null", "unknown")

_CURLY_QUOTES = "\u2018\u2019\u201c\u201d"
_STRAIGHT_QUOTES = "''\"\""
_ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"
_WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"
_CLEAN_ASCII_PATTERN = r"\A[!-~]++(?: [!-~]++)*+\z"
_ASCII_WORDS_PATTERN = r"\A[A-Za-z ]*\z"
_LETTER_RUNS_PATTERN = r"\p{LC}+|\P{LC}+"


def null_if_missing(name: str, spellings: Iterable[str] = NULL_VALUES) -> Column:
    """Replace values that exactly match a missing-value marker in ``spellings`` with null."""
    col_sql = quoted(name)
    return F.expr(f"CASE WHEN NOT {in_list_sql(col_sql, spellings)} THEN {col_sql} END")


def clean_text(name: str, placeholders: Iterable[str] = PLACEHOLDERS) -> Column:
    """Apply Unicode NFKD, strip zero-width characters, normalize whitespace and quotes, and map placeholders to null.

    Spark SQL has no Unicode normalization function, so this calls the ICU library bundled with Spark. Most values are
    already clean ASCII and take a fast path that skips normalization.
    """
    col_sql = quoted(name)
    placeholders = tuple(placeholders)
    nfkd_sql = f"reflect('com.ibm.icu.text.Normalizer', 'decompose', {col_sql}, true)"
    translated_sql = f"translate({nfkd_sql}, {literal(_CURLY_QUOTES + _ZERO_WIDTH)}, {literal(_STRAIGHT_QUOTES)})"
    cleaned_sql = (
        f"trim(regexp_replace({translated_sql}, {literal(_WHITESPACE_PATTERN)}, ' '))"
    )
    return F.expr(f"""
        CASE WHEN {col_sql} RLIKE {literal(_CLEAN_ASCII_PATTERN)} AND NOT {in_list_sql(col_sql, placeholders)} THEN {col_sql}
             WHEN {col_sql} IS NOT NULL THEN get(filter(array({cleaned_sql}), text -> NOT {in_list_sql("text", placeholders)}), 0)
        END""")


def title_case(name: str) -> Column:
    """Capitalize each run of cased letters, e.g. ``for-profit`` to ``For-Profit``. ``initcap`` only splits on spaces."""
    col_sql = quoted(name)
    capitalized_sql = f"transform(regexp_extract_all({col_sql}, {literal(_LETTER_RUNS_PATTERN)}, 0), run -> initcap(run))"
    return F.expr(
        f"IF({col_sql} RLIKE {literal(_ASCII_WORDS_PATTERN)}, initcap({col_sql}), array_join({capitalized_sql}, ''))"
    )


def recode(name: str, mapping: Mapping[str, str]) -> Column:
    """Replace labels that exactly match a key in ``mapping``. Other labels and nulls pass through."""
    col_sql = quoted(name)
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return F.expr(
        f"CASE {col_sql} {branches} ELSE {col_sql} END" if mapping else col_sql
    )
