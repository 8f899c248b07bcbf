"""Tests for parsing additional date formats."""

import re
from datetime import datetime

import pytest

from featuretable.functions.date_patterns import normalize_date_string
from featuretable.plans.measures.panel import typed_measures
from tests.support import assert_rows_equal, make_df

DATE_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss", "yyyy/MM/dd", "MMM d, yyyy"]

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.mark.parametrize(
    ("layouts", "read", "unread"),
    [
        (
            DATE_FORMATS,
            {
                " 2021-03-14T10:02:03 ": "2021-03-14 10:02:03",
                "2016-12-31T23:59:60": "2017-01-01 00:00:00",
                "2024/02/29": "2024-02-29 00:00:00",
                "mAR 4, 2021": "2021-03-04 00:00:00",
                "  Dec 24, 0021": "0021-12-24 00:00:00",
            },
            [
                "2021-03-14T24:00:00",
                "2021-03-14T10:60:00",
                "2021-03-14T10:00:61",
                "2023/02/29",
                "Feb 30, 2021",
                None,
            ],
        ),
        (
            ["d/M/yyyy", "M/d/yyyy", "MMMM d, yyyy H'h'", "yyyyMd", " dd.MM.yyyy"],
            {
                "3/4/2021": "2021-04-03 00:00:00",
                "3/25/2021": "2021-03-25 00:00:00",
                "September 8, 2024 7h": "2024-09-08 07:00:00",
                "2021111": "2021-11-01 00:00:00",
                "  01.02.2003": "2003-02-01 00:00:00",
            },
            ["13/13/2021", "2021131", "0/1/2021", "01.02.2003"],
        ),
    ],
)
def test_normalizes_valid_dates_and_leaves_other_values_unchanged(
    spark, layouts, read, unread
):
    df = make_df(spark, "cell string", [(value,) for value in [*read, *unread]])
    assert dict(
        df.select("cell", normalize_date_string("cell", layouts)).collect()
    ) == read | dict(zip(unread, unread))


def test_codegen_for_multiple_formats_stays_under_jit_limit(spark, capsys):
    df = spark.range(1).selectExpr(*(f"string(id + {i}) AS date_{i}" for i in range(3)))
    df.select(
        *(normalize_date_string(name, DATE_FORMATS) for name in df.columns)
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_parses_measure_periods_in_additional_and_default_formats(spark):
    schema = "provider_number string, measure_id string, measure_value string, period_start string, period_end string"
    measures_df = make_df(
        spark,
        schema,
        [
            ("1", "A", "2", "Jan 2, 2021", "20210331"),
            ("1", "A", "3", "2021/02/30", None),
        ],
    )
    periods_df = typed_measures(measures_df, [], DATE_FORMATS).select(
        "period_start", "period_end"
    )
    assert_rows_equal(
        periods_df, [(datetime(2021, 1, 2), datetime(2021, 3, 31)), (None, None)]
    )
