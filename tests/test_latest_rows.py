"""Test selection of the latest row per facility and measure from a long synthetic history."""

import random
from datetime import datetime

import pytest

from featuretable.operators.dedupe import keep_last
from featuretable.plans.measures import panel
from tests.support import assert_rows_equal, make_df

SCHEMA = "ccn string, measure_id string, value double, period_end timestamp_ntz, source string, row_no long"
PERIODS = [
    datetime(year, month, 30) for year in range(2020, 2026) for month in (3, 6, 9, 12)
]


def reference_latest_rows(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[3] or datetime.min, *row[4:]))
    return {row[:2]: row for row in sorted_rows if None not in row[:2]}.values()


def test_superseded_periods_are_pruned_before_deduplication(spark, monkeypatch):
    history = {"CURRENT": PERIODS[4:], "RETIRED": PERIODS[:10]}
    row_keys = [
        (f"{key:06}", measure_id, end)
        for key in range(50)
        for measure_id, ends in history.items()
        for end in ends
    ]
    rows = [
        (ccn, measure_id, float(n), end, "mds", n)
        for n, (ccn, measure_id, end) in enumerate(row_keys)
    ]
    candidate_counts = []

    def spy_keep_last(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return keep_last(candidates_df, *args)

    monkeypatch.setattr(panel, "keep_last", spy_keep_last)
    assert_rows_equal(
        panel.get_latest_typed_rows(make_df(spark, SCHEMA, rows)),
        reference_latest_rows(rows),
    )
    assert candidate_counts == [len(rows) // 10]


@pytest.mark.parametrize("measures", [3, 100])
def test_keeps_latest_row_even_for_stale_or_sparse_series(spark, measures):
    choose = random.Random(measures).choice
    measure_ids = [None, "", "it's \\ ${odd}", *(f"M{n}" for n in range(measures))]
    periods_by_ccn = {
        "000001": [*PERIODS, None, PERIODS[-1].replace(hour=9)],
        "000002": PERIODS[-2:],
        "000003": [*PERIODS[:3], datetime(1969, 12, 31, 23)],
        "000004": [None],
        "000005": [PERIODS[0]] * 30 + [datetime(2200, 1, 1)],
        None: PERIODS,
    }
    rows = [
        (
            ccn,
            choose(measure_ids),
            choose([None, float(n)]),
            choose(periods_by_ccn[ccn]),
            choose(["claims", "mds"]),
            n,
        )
        for n, ccn in enumerate([*periods_by_ccn] * 800)
    ]
    assert_rows_equal(
        panel.get_latest_typed_rows(make_df(spark, SCHEMA, rows + rows[::3])),
        reference_latest_rows(rows),
    )


@pytest.mark.parametrize("count", [0, 3])
def test_keeps_last_row_when_all_periods_are_null(spark, count):
    rows = [("000001", "M", float(n), None, "mds", n) for n in range(count)]
    assert_rows_equal(
        panel.get_latest_typed_rows(make_df(spark, SCHEMA, rows)), rows[-1:]
    )
