"""DuckDB reference queries for validating job output against a second engine.

Each ``.sql`` file next to a job is a single ``SELECT`` over the input tables. Three templating features keep the files
readable: ``{name}`` references the result of another file, ``@number(column)`` expands one of the parsing macros below,
and the directive ``-- replace a by b`` makes subsequent files resolve ``{a}`` to ``{b}``, to reuse the same logic on
different input. ``{earlier_name}`` is ``{name}`` restricted to rows received before the last delivery.
"""

import re
import unicodedata
from collections.abc import Iterable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# Missing-value markers written by spreadsheets and statistics tools.
_NULL_VALUES_SQL = """'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""

# DuckDB lacks NFKD, so use a lookup table for Latin letters, punctuation, symbols, ligatures and full-width forms.
_NFKD_CODE_POINT_RANGES = (
    (0xA0, 0x180),
    (0x2000, 0x2180),
    (0x3000, 0x3001),
    (0xFB00, 0xFB07),
    (0xFF01, 0xFF5F),
)

_SQL_MACROS = {
    "cell": f"CASE WHEN ?? NOT IN ({_NULL_VALUES_SQL}) THEN ?? END",
    "ccn": "lpad(right(nullif(regexp_extract(@cell(??), '[0-9]+'), ''), 6), 6, '0')",
    "bare": "trim(regexp_replace(??, '[,$%]', '', 'g'), ' ')",
    "number": r"""CASE WHEN regexp_full_match(@bare(??), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(@bare(??) AS DOUBLE)) THEN TRY_CAST(@bare(??) AS DOUBLE) END""",
    "date": r"""CASE WHEN regexp_full_match(??, ' *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}|\d{8}) *')
        THEN try_strptime(trim(??), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%Y%m%d']) END""",
    "text": r"""list_filter(
        [trim(regexp_replace(translate(
            array_to_string([coalesce(unfolded[c], c) FOR c IN regexp_extract_all(@cell(??), '(?s).')], ''),
            '‘’“”' || chr(8203) || chr(8204) || chr(8205) || chr(65279), repeat(chr(39), 2) || repeat('"', 2)
        ), '[\pZ\x09-\x0d\x1c-\x1f\x85]+', ' ', 'g'), ' ')],
        lambda t: t NOT IN ('', '-', '--', '.', 'n/a', 'na', 'nan', 'none', 'null', 'unknown'))[1]""",
    "title": r"""array_to_string([upper(run[1]) || lower(run[2:])
        FOR run IN regexp_extract_all(??, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], '')""",
    "days_ago": "floor(epoch(TIMESTAMP '2025-09-30' - ??) / 86400)::BIGINT",
}


def _build_nfkd_map_sql() -> str:
    characters = (
        chr(code)
        for start, end in _NFKD_CODE_POINT_RANGES
        for code in range(start, end)
    )
    pairs = (
        (character, unicodedata.normalize("NFKD", character))
        for character in characters
    )
    entries = (
        "'{}': '{}'".format(old, new.replace("'", "''"))
        for old, new in pairs
        if old != new
    )
    return f"SELECT MAP {{{', '.join(entries)}}} AS unfolded"


def _expand_macros(sql: str) -> str:
    def expand(match: re.Match) -> str:
        return f"({_expand_macros(_SQL_MACROS[match[1]].replace('??', match[2]))})"

    return re.sub(r"@(\w+)\(([\w.]+)\)", expand, sql)


def _exclude_last_delivery(sql: str) -> str:
    extracts = "provider_info|penalties|survey_dates|health_citations|vbp_performance|qm_claims|qm_mds"
    return re.sub(
        rf"FROM ({extracts})\b",
        r"FROM (FROM \1 WHERE received_at < TIMESTAMP '2025-07-01')",
        sql,
    )


def build_statement(name: str, search_dirs: Iterable[Path] = ()) -> str:
    """Build a self-contained query from ``<name>.sql``, looked up in this package and in ``search_dirs``."""
    sql_files = {
        path.stem: path
        for directory in (_PACKAGE_DIR, *search_dirs)
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}
    replacements: dict[str, str] = {}

    def add_cte(query_name: str) -> str:
        query_name = replacements.get(query_name, query_name)
        if query_name.startswith("earlier_"):
            ctes[query_name] = _exclude_last_delivery(
                build_statement(query_name.removeprefix("earlier_"), search_dirs)
            )
        elif query_name not in ctes:
            sql = (
                _build_nfkd_map_sql()
                if query_name == "unfoldings"
                else sql_files[query_name].read_text(encoding="utf-8")
            )
            replacements.update(
                re.findall(r"^-- replace (\w+) by (\w+)$", sql, re.MULTILINE)
            )
            ctes[query_name] = _expand_macros(
                re.sub(r"\{([a-z_]+)\}", lambda match: add_cte(match[1]), sql)
            )
        return f"{query_name}_rows"

    final_cte = add_cte(name)
    definitions = ",\n".join(
        f"{query_name}_rows AS MATERIALIZED (\n{sql}\n)"
        for query_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {final_cte}"
