"""Tests that a corrected Gold table matches a full rebuild from the corrected rows. All rows are synthetic."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from featuretable.cli import main
from featuretable.plans.gold import refresh
from featuretable.plans.gold.corrections import (
    apply_corrections,
    get_event_history,
    refresh_correctable,
)
from featuretable.plans.gold.features import build_gold
from featuretable.plans.gold.refresh import advance_gold, refresh_gold
from featuretable.plans.layouts import LAYOUTS
from featuretable.plans.settings import Settings
from featuretable.sources import segments
from featuretable.sources.versions import VersionedFolder
from tests.support import assert_rows_equal, make_df

SETTINGS = Settings(date(2025, 9, 30), window_months=12)
PENALTIES_SCHEMA = "row_no long, provider_number string, issued_date string, fine_amount string, payment_denial string"
FEATURE_COLUMNS = (
    "ccn",
    "penalty_events_36mo",
    "total_fines_usd_36mo",
    "had_any_payment_denial",
)

DELIVERED_PENALTIES = {
    0: ("2", "9999-12-05", "640", "N"),
    1: ("1", "2025-03-01", "1e18", "Y"),
    2: ("1", "2025-03-01", "0.25", "N"),
    3: ("2", "2024-11-20", "40", "N"),
    4: ("3", None, "80", "Y"),
    5: ("3", "2020-01-01", "160", "N"),
    6: ("4", "2025-06-15", "320", "N"),
}


def make_roster_extract(spark):
    listings = [(row_no, str(row_no), "OH") for row_no in range(1, 5)]
    return {
        "provider_info": make_df(
            spark, "row_no long, provider_number string, state string", listings
        )
    }


def make_penalties_extract(spark, rows):
    df = make_df(
        spark, PENALTIES_SCHEMA, [(row_no, *values) for row_no, values in rows.items()]
    )
    return {
        "penalties": df.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS received_at")
    }


def withdraw(store, correction_name, *row_numbers):
    get_event_history(store).withdraw(
        correction_name,
        make_df(
            store.spark,
            "kind string, row_no long",
            [("penalty", n) for n in row_numbers],
        ),
    )


def assert_matches_full_rebuild(store, rows, settings=SETTINGS):
    assert_rows_equal(
        store.read("gold"),
        build_gold(
            make_roster_extract(store.spark)
            | make_penalties_extract(store.spark, rows),
            settings,
        ).collect(),
    )


def exclude_rows(rows, *row_numbers):
    return {
        row_no: values for row_no, values in rows.items() if row_no not in row_numbers
    }


@pytest.fixture
def store(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path / "store")
    refresh_correctable(
        folder,
        "first",
        make_roster_extract(spark) | make_penalties_extract(spark, DELIVERED_PENALTIES),
        SETTINGS,
    )
    return folder


def test_withdrawal_touches_only_affected_partition_and_removes_event_from_aggregates(
    spark, store
):
    # Deliberately corrupt a partition older than the window so that any attempt to read it fails.
    (part_file,) = Path(store.root).glob(
        "_history/*/events/event_month=2020-01/*.parquet"
    )
    part_file.write_bytes(b"not parquet")
    withdraw(store, "appeal", 1)
    for _ in range(2):
        apply_corrections(store, SETTINGS)
    assert store.current_number() == 2
    written_dirs = {
        path.parent.relative_to(store.current()).as_posix()
        for path in Path(store.current()).rglob("*.parquet")
    }
    assert written_dirs == {"gold", "penalties/event_month=2025-03"}
    assert_rows_equal(
        store.read("gold").filter("ccn = '000001'").select(*FEATURE_COLUMNS),
        [("000001", 1, 0.25, 0)],
    )
    with pytest.raises(ValueError, match="correctable"):
        refresh_gold(
            store,
            "past the history",
            make_penalties_extract(spark, DELIVERED_PENALTIES),
            SETTINGS,
        )


def test_events_move_between_months_and_facilities_across_compaction_and_as_of_change(
    spark, store, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 2)
    first_updates = {
        3: ("1", "2025-08-01", "7", "N"),
        5: ("2", "2024-12-01", "9", "Y"),
        6: ("4", "2019-01-01", "320", "N"),
    }
    get_event_history(store).restate(
        "first appeals", make_penalties_extract(spark, first_updates)
    )
    withdraw(store, "disputes", 1, 4)
    apply_corrections(store, SETTINGS)
    assert_matches_full_rebuild(
        store, exclude_rows(DELIVERED_PENALTIES | first_updates, 1, 4)
    )

    later_settings = replace(SETTINGS, as_of=date(2026, 1, 31))
    second_updates = {3: ("2", "soon", "5", "N"), 4: DELIVERED_PENALTIES[4]}
    advance_gold(store, later_settings)
    get_event_history(store).restate(
        "second appeals", make_penalties_extract(spark, second_updates)
    )
    apply_corrections(store, later_settings)
    assert_matches_full_rebuild(
        store,
        exclude_rows(DELIVERED_PENALTIES | first_updates | second_updates, 1),
        later_settings,
    )


def test_corrections_before_retry_of_failed_delivery_count_each_event_once(
    spark, store, monkeypatch
):
    late_rows = {
        7: ("1", "2025-03-02", "1", "N"),
        8: ("2", "2025-03-03", "2", "Y"),
        9: ("4", "2025-03-04", "4", "Y"),
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "write_parquet", lambda *_: 1 / 0)
        refresh_correctable(
            store, "late", make_penalties_extract(spark, late_rows), SETTINGS
        )
    with pytest.raises(ValueError, match="repeat it"):
        refresh_correctable(store, "next", make_penalties_extract(spark, {}), SETTINGS)

    updates = {8: ("2", "2025-03-03", "0.5", "N")}
    get_event_history(store).restate("appeal", make_penalties_extract(spark, updates))
    withdraw(store, "disputes", 1, 9)
    apply_corrections(store, SETTINGS)
    refresh_correctable(
        store, "late", make_penalties_extract(spark, late_rows), SETTINGS
    )
    assert_matches_full_rebuild(
        store, exclude_rows(DELIVERED_PENALTIES | late_rows | updates, 1, 9)
    )


def test_store_without_event_history_cannot_become_correctable(spark, tmp_path):
    store_without_history = VersionedFolder(spark, tmp_path)
    refresh_gold(store_without_history, "first", make_roster_extract(spark), SETTINGS)
    with pytest.raises(ValueError, match="no event history"):
        refresh_correctable(
            store_without_history,
            "second",
            make_penalties_extract(spark, DELIVERED_PENALTIES),
            SETTINGS,
        )
    with pytest.raises(ValueError, match="no event history"):
        apply_corrections(store_without_history, SETTINGS)


def test_cli_restates_and_withdraws_rows_from_csv_files(spark, tmp_path):
    def run_cli(batch_name, *args, **extracts):
        (tmp_path / batch_name).mkdir()
        for extract, records in extracts.items():
            with (tmp_path / batch_name / LAYOUTS[extract].file_name).open(
                "w", newline=""
            ) as file:
                csv.writer(file).writerows(records)
        dir_args = [
            "--data-dir",
            str(tmp_path / batch_name),
            "--out-dir",
            str(tmp_path / "store"),
        ]
        main(
            [
                *args,
                batch_name,
                *dir_args,
                "--as-of",
                "2025-09-30",
                "--date-layout",
                "MMM d, yyyy",
            ]
        )

    header = ("row_no", "CCN", "Issued Date", "Fine Amount", "Payment Denial")
    rows = [
        (1, 1, "Mar 4, 2025", 100, "Y"),
        (2, 1, "Mar 6, 2025", 20, "N"),
        (3, 1, "Mar 8, 2025", 3, "N"),
    ]
    run_cli(
        "july",
        "refresh",
        "--correctable",
        "--delivery",
        provider_info=[["CCN"], [1]],
        penalties=[header, *rows],
    )
    run_cli(
        "appeals",
        "correct",
        "--correction",
        penalties=[header, (2, 1, "Mar 6, 2025", 10, "N")],
    )
    run_cli(
        "disputes", "correct", "--withdraw", "--correction", penalties=[["row_no"], [1]]
    )
    assert_rows_equal(
        VersionedFolder(spark, tmp_path / "store")
        .read("gold")
        .select(*FEATURE_COLUMNS),
        [("000001", 2, 13, 0)],
    )
