"""Tests for the column parsers, using explicit cases and plain Python equivalents. All corrupted text is synthetic."""

import csv
import io
import re
import unicodedata
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featuretable.functions.codes import (
    map_code_to_weight,
    extract_first_letter,
    parse_flag,
)
from featuretable.functions.csv_text import (
    has_wider_record,
    split_fields,
    split_records,
)
from featuretable.functions.dates import (
    DateLayout,
    days_since,
    is_recent,
    latest_date,
    parse_date,
    get_quarter_ends,
)
from featuretable.functions.expressions import literal
from featuretable.functions.headers import (
    normalize_name,
    normalize_names_column,
    resolve_roles,
    resolve_roles_column,
)
from featuretable.functions.keys import normalize_key
from featuretable.functions.numbers import clip, negate_where, parse_number
from featuretable.functions.text import (
    PLACEHOLDERS,
    clean_text,
    null_if_missing,
    recode,
    title_case,
)
from featuretable.plans.events.citations import GRADE_WEIGHTS
from featuretable.plans.layouts import CITATION_ROLES, MEASURE_ROLES, PENALTY_ROLES
from tests.support import make_df

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
batch_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def cell_batches(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=60, max_size=120)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, f"cell {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, expression, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


def test_null_markers_match_exactly(spark):
    assert_expression_results(
        spark,
        null_if_missing("cell"),
        {"NA": None, "": None, "1.#IND": None, " NA": " NA", "001": "001"},
    )


def test_clean_text(spark):
    expected = {
        "\N{LATIN SMALL LIGATURE FI}ne": "fine",
        "\N{LATIN SMALL LETTER E WITH ACUTE}": "e\N{COMBINING ACUTE ACCENT}",
        "a\N{ZERO WIDTH SPACE}b": "ab",
        "a\N{NO-BREAK SPACE} b\x1c\r\n": "a b",
        "it\N{RIGHT SINGLE QUOTATION MARK}s": "it's",
        " N/A ": "N/A",
        "UNKNOWN": "UNKNOWN",
        **dict.fromkeys(
            ["--", "unknown", " none ", " ", "\N{ZERO WIDTH JOINER}", None]
        ),
    }
    assert_expression_results(spark, clean_text("cell"), expected)
    assert_expression_results(
        spark, clean_text("cell", ["tbd"]), {" tbd": None, "--": "--"}
    )


def test_clean_text_handles_long_strings(spark):
    long_text = " ".join(["word"] * 200_000)
    assert evaluate_expression(
        spark, clean_text("cell"), [long_text, long_text + "\t"]
    ) == [long_text, long_text]


_CHARACTERS = st.characters(
    max_codepoint=0x33FF, exclude_categories=["Cn"]
) | st.sampled_from(" -.na")


@batch_settings
@given(cell_batches(st.text(_CHARACTERS, max_size=8)))
def test_clean_text_matches_python(spark, values):
    zero_width_map = dict.fromkeys([0x200B, 0x200C, 0x200D, 0xFEFF])
    quote_map = {0x2018: "'", 0x2019: "'", 0x201C: '"', 0x201D: '"'}
    cleaned = (
        " ".join(
            unicodedata.normalize("NFKD", value)
            .translate(zero_width_map | quote_map)
            .split()
        )
        for value in values
    )
    assert evaluate_expression(spark, clean_text("cell"), values) == [
        None if text in PLACEHOLDERS else text for text in cleaned
    ]


@batch_settings
@given(
    cell_batches(
        st.text(
            "abXY3 -'_\N{COMBINING ACUTE ACCENT}\N{CYRILLIC SMALL LETTER DE}",
            max_size=10,
        )
    )
)
def test_title_case_matches_python(spark, values):
    assert evaluate_expression(spark, title_case("cell"), [*values, None]) == [
        *(value.title() for value in values),
        None,
    ]


def test_recode_matches_whole_labels(spark):
    assert_expression_results(
        spark,
        recode("cell", {"it's": "yes"}),
        {"it's": "yes", "it's not": "it's not", None: None},
    )
    assert_expression_results(spark, recode("cell", {}), {"a": "a"})


def test_literals_round_trip_through_sql_parser(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "50\\%",
        'say "hi"\n',
        "-- no comment",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_normalize_key(spark):
    expected = {
        "15009": "015009",
        "1234567": "234567",
        "15009.0": "015009",
        "14E247": "000014",
        "abc": None,
        None: None,
    }
    assert_expression_results(spark, normalize_key("cell"), expected)
    assert_expression_results(
        spark, normalize_key("cell", width=3), {"7": "007", "12345": "345"}
    )


@batch_settings
@given(cell_batches(st.text("0123456789 .E\n\N{FULLWIDTH DIGIT ONE}", max_size=10)))
def test_normalize_key_matches_python_and_is_idempotent(spark, values):
    matches = (re.search("[0-9]+", value) for value in values)
    keys = [match and match[0][-6:].rjust(6, "0") for match in matches]
    assert (
        evaluate_expression(spark, normalize_key("cell"), values + keys) == keys + keys
    )


def test_parse_number(spark):
    valid_cases = {
        "$1,200.50": 1200.5,
        "12%": 12,
        "1e3": 1000,
        ".5": 0.5,
        "5.": 5,
        " +3 ": 3,
        "-$4": -4,
        "9" * 40: 1e40,
    }
    invalid_inputs = [
        "(5)",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "9" * 400,
        "1 2",
        "1\n",
        "$",
        ".",
        None,
    ]
    assert_expression_results(
        spark, parse_number("cell"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_never_returns_negative_zero(spark):
    assert repr(evaluate_expression(spark, parse_number("cell"), ["-0"])) == "[0.0]"
    assert (
        repr(
            evaluate_expression(
                spark, negate_where(F.lit(True), "cell"), [0.0, 2.0], "double"
            )
        )
        == "[0.0, -2.0]"
    )


def test_clip_preserves_nulls(spark):
    assert_expression_results(
        spark,
        clip(F.col("cell"), 0.0, 1.0),
        {-1.0: 0.0, 0.5: 0.5, 7.0: 1.0, None: None},
        "double",
    )


def test_parse_date(spark):
    valid_cases = dict.fromkeys(
        ["2025-01-02", "1/2/2025", "01/02/2025", " 20250102 "], datetime(2025, 1, 2)
    )
    valid_cases["2024-09-08 00:30:00"] = datetime(2024, 9, 8, 0, 30)
    invalid_inputs = [
        "2025-02-30",
        "13/1/2025",
        "2025-1-2",
        "2025",
        "00000101",
        "2025-01-02 24:00:00",
        "2025-01-02T10:00:00",
    ]
    assert_expression_results(
        spark, parse_date("cell"), valid_cases | dict.fromkeys([*invalid_inputs, None])
    )


def test_parse_date_accepts_custom_formats(spark):
    dotted_format = DateLayout(r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1")
    assert_expression_results(
        spark,
        parse_date("cell", [dotted_format]),
        {"02.01.2025": datetime(2025, 1, 2), "2025-01-02": None},
    )


def test_days_since_rounds_down(spark):
    expected = {
        datetime(2025, 9, 20): 10,
        datetime(2025, 9, 29, 10): 0,
        datetime(2025, 9, 30, 10): -1,
        None: None,
    }
    assert_expression_results(
        spark, days_since("cell", date(2025, 9, 30)), expected, "timestamp_ntz"
    )


def test_is_recent_includes_boundary_future_and_null_dates(spark):
    expected = {
        datetime(2022, 10, 15, 23, 59): False,
        datetime(2022, 10, 16): True,
        datetime(2030, 1, 1): True,
        None: True,
    }
    assert_expression_results(
        spark, is_recent("cell", date(2025, 9, 30), 36), expected, "timestamp_ntz"
    )


def test_latest_date_accepts_any_number_of_columns(spark):
    early = datetime(2024, 1, 1)
    late = datetime(2025, 1, 1)
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz",
        [(early, None, late)],
    )
    latest_cols = (
        latest_date([F.col(name) for name in names]) for names in ("", "a", "abc")
    )
    assert tuple(df.select(*latest_cols).first()) == (None, early, late)


def test_get_quarter_ends():
    assert get_quarter_ends(date(2025, 3, 31), 2) == [
        date(2024, 12, 31),
        date(2025, 3, 31),
    ]
    assert get_quarter_ends(date(2025, 3, 30), 2) == [
        date(2024, 9, 30),
        date(2024, 12, 31),
    ]


def test_parse_flag(spark):
    assert_expression_results(
        spark,
        parse_flag("cell"),
        {"y": 1, "True": 1, "1": 1, "1.0": 0, " Y": 0, None: 0},
    )


def test_grade_extraction_and_weights(spark):
    assert_expression_results(
        spark,
        extract_first_letter("cell", GRADE_WEIGHTS),
        {"c": "C", "SS=G": "G", "Level G": "L", "Z": None, None: None},
    )
    assert_expression_results(
        spark,
        map_code_to_weight("cell", GRADE_WEIGHTS),
        {"C": 1, "D": 2, "I": 4, "L": 8, None: 0},
    )


def test_normalize_name():
    headers = ["CMS Certification Number (CCN)", "County/Parish", "__A__b ", "#"]
    assert list(map(normalize_name, headers)) == [
        "cms_certification_number_ccn",
        "county_parish",
        "a_b",
        "",
    ]


@batch_settings
@given(cell_batches(st.text(st.characters(max_codepoint=0x24F), max_size=8)))
def test_spark_header_normalization_matches_python(spark, header):
    assert evaluate_expression(
        spark, normalize_names_column("cell"), [header], "array<string>"
    ) == [list(map(normalize_name, header))]


@pytest.mark.parametrize(
    ("roles", "names", "expected"),
    [
        (
            PENALTY_ROLES,
            "ccn penalty_date penalty_type fine_amount",
            ["ccn", "penalty_date", "fine_amount", None],
        ),
        (
            CITATION_ROLES,
            "former_ccn provider_number survey_type survey_date",
            ["provider_number", None, "survey_date"],
        ),
        (CITATION_ROLES, "severity_2 severity", [None, "severity", None]),
        (
            MEASURE_ROLES,
            "period_start_date rate value",
            [None, None, "value", "period_start_date", None],
        ),
    ],
)
def test_resolve_roles_prefers_specific_tokens_and_assigns_one_role_per_column(
    roles, names, expected
):
    assert list(resolve_roles(names.split(), roles).values()) == expected


def test_role_overrides_take_precedence():
    assert (
        resolve_roles(["start_date", "paid"], PENALTY_ROLES, {"date": "paid"})["date"]
        == "paid"
    )
    with pytest.raises(ValueError, match="no such role or column"):
        resolve_roles(["ccn"], PENALTY_ROLES, {"date": "paid"})


_TOKENS = st.sampled_from("ccn measure id value rate period start end date".split())


@batch_settings
@given(
    cell_batches(
        st.lists(
            st.lists(_TOKENS, min_size=1, max_size=3).map("_".join),
            unique=True,
            max_size=6,
        )
    )
)
def test_spark_role_resolution_matches_python(spark, headers):
    resolved = evaluate_expression(
        spark, resolve_roles_column("cell", MEASURE_ROLES), headers, "array<string>"
    )
    assert resolved == [resolve_roles(names, MEASURE_ROLES) for names in headers]


@batch_settings
@given(
    cell_batches(
        st.lists(st.text('a,"\\ \r\n\N{EURO SIGN}', max_size=5), min_size=1, max_size=4)
    ),
    st.sampled_from(["\n", "\r\n", "\n\r\n"]),
    st.sampled_from(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]),
)
def test_csv_text_round_trips(spark, records, line_ending, bom):
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if line_ending == "\n" else csv.QUOTE_MINIMAL
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(records)
    [lines] = evaluate_expression(
        spark, split_records("cell"), [bom + buffer.getvalue()]
    )
    assert evaluate_expression(spark, split_fields("cell"), lines) == records
    widths = [1, 2, 3, 4]
    exceeds_width = F.array(
        *(has_wider_record("cell", F.lit(width)) for width in widths)
    )
    assert evaluate_expression(spark, exceeds_width, [bom + buffer.getvalue()]) == [
        [max(map(len, records)) > width for width in widths]
    ]


def test_csv_text_handles_large_fields_and_unbalanced_quotes(spark):
    [lines] = evaluate_expression(
        spark,
        split_records("cell"),
        ['1,"' + 'x""\n' * 100_000 + '"\n2,5" pipe\n3,"open\n4,ok'],
    )
    expected = [["1", 'x"\n' * 100_000], ["2", '5" pipe'], ["3", '"open'], ["4", "ok"]]
    assert evaluate_expression(spark, split_fields("cell"), lines) == expected
