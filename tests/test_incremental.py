"""Test that streams and merges match the batch result regardless of batch boundaries or interruptions."""

import time
from datetime import date

import pytest

from featuretable.expected_sql import build_statement
from featuretable.jobs import JOBS
from featuretable.plans.events.penalties import penalty_totals
from featuretable.plans.settings import RELEASE_DATE, WINDOW_MONTHS
from featuretable.sources import versions
from featuretable.sources.tables import TableFolder
from featuretable.streaming.ingest import read_ingested, read_ingested_records
from featuretable.streaming.store import StreamStore
from tests.odd_tables import generate_archive_rows, generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql_file,
    write_table,
)

# Maps each stream to its input tables and the SQL file that defines its expected final output.
STREAMS = {
    "stream_roster": (["provider_info"], "stream_roster"),
    "stream_penalty_rollup": (["penalties"], "penalty_rollup"),
    "stream_monthly_severity": (["health_citations"], "stream_monthly_severity"),
    "stream_daily_quality": (["qm_claims", "qm_mds"], "stream_daily_quality"),
    "stream_facility_scores": (["qm_claims", "qm_mds"], "stream_facility_scores"),
    "stream_file_ingest": (["extract_files"], "stream_file_ingest"),
}


def inject_publish_failure(patch, after_commit: bool):
    """Fail the next publish just before its commit marker is written, or after it but before the batch checkpoint."""
    write_text = versions.write_text

    def fail_on_marker_write(spark, path, text):
        is_marker = "/_published/" in path
        if after_commit or not is_marker:
            write_text(spark, path, text)
        if is_marker:
            raise RuntimeError("stopped for the test")

    patch.setattr(versions, "write_text", fail_on_marker_write)


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    rows = generate_edge_case_rows()["penalties"]
    folder = tmp_path / "in" / "penalties.parquet"
    folder.mkdir(parents=True)
    store = StreamStore(spark, tmp_path / "out", interval="100 milliseconds")
    rollup_df = penalty_totals(
        TableFolder(spark, folder.parent).stream_extract("penalties"),
        RELEASE_DATE,
        WINDOW_MONTHS,
    )
    query = store.maintain("rollup", rollup_df, ["ccn"])
    try:
        for part in range(2):
            write_table(tmp_path / "landing.parquet", "penalties", rows[part::2])
            (tmp_path / "landing.parquet").rename(folder / f"part-{part}.parquet")
            deadline = time.monotonic() + 120
            while len(store.folder("rollup").versions()) <= part:
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        store.table("rollup", rollup_df.schema, ["ccn"]).read(),
        build_statement("penalty_rollup"),
        folder.parent,
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "penalties.parquet").mkdir()
    assert JOBS["stream_penalty_rollup"](spark, str(tmp_path)).count() == 0


def test_ingest_stores_records_by_kind_and_quarantines_unusable_files(
    spark, datasets, tmp_path
):
    JOBS["stream_file_ingest"](spark, str(datasets["odd"]), str(tmp_path))
    store = StreamStore(spark, tmp_path)
    files = {row["file_id"]: row for row in generate_archive_rows()}

    cells = run_sql_file(datasets["odd"], "scan_csv_files")[
        ["file_id", "record_no", "column_name", "cell"]
    ]
    expected = [
        cell
        for cell in cells.itertuples(index=False)
        if files[cell.file_id]["kind"] == "penalties"
    ]
    assert_rows_equal(
        read_ingested_records(store, "penalties").selectExpr(
            "file_id", "record_no", "explode(cells)"
        ),
        expected,
    )

    unusable = run_sql_file(datasets["odd"], "unusable_files").itertuples()
    quarantine_df = read_ingested(store, "quarantine").select(
        "file_id", "status", "content"
    )
    assert_rows_equal(
        quarantine_df,
        [
            (file.file_id, file.status, files[file.file_id]["content"])
            for file in unusable
        ],
    )


def test_stream_rejects_resume_with_different_as_of_date(spark, tmp_path):
    (tmp_path / "penalties.parquet").mkdir()
    JOBS["stream_penalty_rollup"](spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(ValueError, match="use a new folder"):
        JOBS["stream_penalty_rollup"](
            spark, str(tmp_path), str(tmp_path / "out"), as_of=date(2026, 1, 1)
        )
