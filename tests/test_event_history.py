"""Tests that the event history matches the extracts for any time window and prunes older month partitions."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from featuretable.jobs import JOBS
from featuretable.plans.events.citations import severity_totals
from featuretable.plans.events.history import (
    EventHistory,
    monthly_timeline,
    find_duplicate_events,
)
from featuretable.plans.events.penalties import penalty_totals
from featuretable.sources import segments
from featuretable.sources.tables import TableFolder
from tests.odd_tables import generate_edge_case_rows
from tests.support import assert_rows_equal, read_folder_contents, make_df, write_table

PENALTIES_SCHEMA = "provider_number string, issued_date string, fine_amount string, payment_denial string"
NUMBERED_PENALTIES_SCHEMA = (
    f"row_no bigint, {PENALTIES_SCHEMA}, received_at timestamp_ntz"
)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Return the edge-case tables and their event history, ingested in two deliveries and then compacted."""
    data_dir = tmp_path_factory.mktemp("history")
    rows_by_table = generate_edge_case_rows()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segments, "MAX_SEGMENTS", 1)
        for part in range(2):
            for name in ("penalties", "health_citations"):
                write_table(
                    data_dir / f"{name}.parquet" / f"{part}.parquet",
                    name,
                    rows_by_table[name][part::2],
                )
            JOBS["event_history_store"](spark, str(data_dir), str(data_dir / "store"))
    return TableFolder(spark, data_dir), EventHistory(spark, data_dir / "store")


def test_every_event_is_stored_once(landed):
    tables, history = landed
    counts = [
        ("penalty", tables.table("penalties").count()),
        ("citation", tables.table("health_citations").count()),
    ]
    assert_rows_equal(history.events().groupBy("kind").count(), counts)


@pytest.mark.parametrize(
    "window", [(date(2025, 9, 30), 36), (date(2024, 2, 29), 1), (date(2040, 1, 1), 0)]
)
def test_timeline_totals_match_extract_rollups(landed, window):
    tables, history = landed
    totals_df = (
        monthly_timeline(history.window(*window))
        .groupBy("ccn")
        .sum()
        .drop("sum(had_any_payment_denial)")
    )
    penalty_totals_df = penalty_totals(tables.extract("penalties"), *window).drop(
        "had_any_payment_denial"
    )
    expected_df = penalty_totals_df.join(
        severity_totals(tables.extract("health_citations"), *window), "ccn", "full"
    )
    assert_rows_equal(totals_df, expected_df.fillna(0).collect())


def test_window_prunes_older_partitions_and_includes_undated_events(spark, tmp_path):
    dates = [
        "0001-01-01",
        "9/30/2024",
        "2024-10-04 23:59:59",
        "20241005",
        "10/31/2024",
        "2031-01-01",
        "soon",
        None,
    ]
    penalties_df = make_df(
        spark,
        PENALTIES_SCHEMA,
        [("1", issued_date, str(2**i), "Y" * i) for i, issued_date in enumerate(dates)],
    )
    history = EventHistory(spark, tmp_path)
    assert history.window(date(2025, 9, 30), 12).isEmpty()
    for _ in range(2):
        history.add("july", {"penalties": penalties_df})
    # Deliberately corrupt the two older partitions so that any attempt to read them fails.
    for month in ("0001-01", "2024-09"):
        (part_file,) = tmp_path.glob(f"*/events/event_month={month}/*.parquet")
        part_file.write_bytes(b"not parquet")

    events_df = history.window(date(2025, 9, 30), 12)
    scanned_months = {
        Path(file).parent.name.removeprefix("event_month=")
        for file in events_df.inputFiles()
    }
    assert scanned_months == {"2024-10", "2031-01", "undated"}
    assert_rows_equal(
        monthly_timeline(events_df).filter(F.col("ccn") == "000001").drop("ccn"),
        [
            ("2024-10", 2, 24, 0, 0, 0),
            ("2031-01", 1, 32, 0, 0, 0),
            ("undated", 2, 192, 0, 0, 0),
        ],
    )


def make_penalties_extract(spark, *rows):
    """Build one facility's penalties extract from (row_no, issued_date, amount) tuples, received in the given order."""
    received_timestamps = (datetime(2025, 1, day) for day in range(1, 32))
    records = [
        (row_no, "1", issued_date, str(amount), "N", next(received_timestamps))
        for row_no, issued_date, amount in rows
    ]
    return {"penalties": make_df(spark, NUMBERED_PENALTIES_SCHEMA, records)}


def test_corrections_move_withdraw_and_reinstate_events_without_rewriting_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 2)
    history = EventHistory(spark, tmp_path)
    history.add(
        "june",
        make_penalties_extract(
            spark, (1, "2025-06-01", 10), (2, "2025-06-02", 20), (3, "2015-06-03", 30)
        ),
    )
    original_contents = read_folder_contents(Path(history.store.current()))

    def get_recent_events():
        return history.window(date(2025, 9, 30), 12).select(
            "row_no", "event_month", "fine_amount"
        )

    withdrawals_df = make_df(
        spark,
        "kind string, row_no int",
        [("penalty", 1), ("penalty", 1), ("citation", 2), ("penalty", 4)],
    )
    history.withdraw("appeal", withdrawals_df)
    assert_rows_equal(get_recent_events(), [(2, "2025-06", 20)])
    history.restate(
        "typos",
        make_penalties_extract(
            spark, (2, "2015-06-02", 20), (3, "2025-06-03", 99), (3, "2025-05-03", 33)
        ),
    )
    assert_rows_equal(get_recent_events(), [(3, "2025-05", 33)])
    history.restate("upheld", make_penalties_extract(spark, (1, None, 5)))
    history.withdraw("appeal", withdrawals_df)
    assert read_folder_contents(Path(history.store.current())) == original_contents

    history.add(
        "july",
        make_penalties_extract(spark, (4, "2025-07-01", 40), (None, "2025-07-02", 50)),
    )
    assert_rows_equal(
        get_recent_events(),
        [(1, "undated", 5), (3, "2025-05", 33), (None, "2025-07", 50)],
    )
    assert_rows_equal(history.events().select("row_no"), zip([1, 2, 3, None]))


@pytest.mark.parametrize("key", [("penalty", None), (None, 1), ("penalties", 1)])
def test_invalid_event_key_rejects_entire_correction(spark, tmp_path, key):
    history = EventHistory(spark, tmp_path)
    with pytest.raises(ValueError, match="needs a row_no"):
        history.withdraw(
            "appeal", make_df(spark, "kind string, row_no int", [("penalty", 2), key])
        )
    assert not history.has_correction("appeal")


def test_duplicates_must_match_on_all_data_columns(spark):
    rows = [
        (7, "1", None, "5"),
        (3, "1", None, "5"),
        (9, "1", None, "5"),
        (4, "1", "5", None),
        (5, "01", None, "5"),
    ]
    penalties_df = make_df(
        spark,
        NUMBERED_PENALTIES_SCHEMA,
        [(*row, None, datetime(2025, 1, row[0])) for row in rows],
    )
    assert_rows_equal(
        find_duplicate_events({"penalties": penalties_df}),
        [("penalty", 7, 3), ("penalty", 9, 3)],
    )


def test_incremental_run_withdraws_only_newly_detected_duplicates(spark, tmp_path):
    base_row = {
        "provider_number": "1",
        "issued_date": "2025-06-01",
        "fine_amount": "10",
    }
    write_table(tmp_path / "health_citations.parquet", "health_citations", [])
    for version, (row_numbers, expected_withdrawn) in enumerate(
        [([5, 6], [6]), ([2, 8], [5, 8])], 1
    ):
        rows = [base_row | {"row_no": row_no} for row_no in row_numbers]
        write_table(
            tmp_path / "penalties.parquet" / f"{version}.parquet", "penalties", rows
        )
        timeline_df = JOBS["event_history_corrections"](
            spark, str(tmp_path), str(tmp_path / "store")
        )
        assert_rows_equal(timeline_df, [("000001", "2025-06", 1, 10, 0, 0, 0)])
        corrections_df = spark.read.parquet(
            str(tmp_path / "store" / "_corrections" / f"{version:08d}" / "rows")
        )
        assert_rows_equal(corrections_df.select("row_no"), zip(expected_withdrawn))
