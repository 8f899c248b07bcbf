"""Tests for the outputs that jobs write in addition to the DataFrame they return."""

from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from featuretable.jobs import JOBS
from featuretable.plans.gold.features import assemble_extracts
from featuretable.plans.gold.queries import load_settings
from featuretable.plans.gold.run import read_extracts
from featuretable.sources.tables import TableFolder
from featuretable.sources.versions import VersionedFolder
from tests.odd_tables import generate_extract_rows, write_tables
from tests.support import assert_rows_equal, run_sql_file, read_csv_folder


@pytest.fixture
def run_job(spark, datasets, tmp_path):
    """Run a job, by default on the edge-case (``odd``) dataset, and return its result and published folder."""

    def run(name, data_dir=datasets["odd"]):
        result_df = JOBS[name](spark, str(data_dir), output_dir=str(tmp_path / "out"))
        return result_df, Path(
            VersionedFolder(spark, tmp_path / "out").current() or tmp_path / "out"
        )

    return run


@pytest.mark.parametrize(
    ("job", "output"),
    [
        ("clean_roster", "clean_provider_info"),
        ("penalty_rollup", "clean_penalties_36mo"),
        ("survey_recency", "clean_survey_dates"),
        ("survey_summary_totals", "clean_survey_summary"),
        ("severity_rate", "clean_health_citations_36mo"),
        ("incentive_lookup", "clean_vbp"),
        ("measures_long", "clean_qm_long"),
        ("facility_scores_peer", "clean_qm_facility_zscores"),
        ("facility_scores_benchmark", "clean_qm_facility_zscores"),
    ],
)
def test_published_csv_matches_returned_rows(spark, run_job, job, output):
    result_df, folder = run_job(job)
    written_df = spark.read.csv(
        str(folder / output), header=True, multiLine=True, escape='"'
    )
    common_fields = [
        field for field in result_df.schema if field.name in written_df.columns
    ]
    assert len(common_fields) > 1
    typed_df = written_df.select(
        *(written_df[field.name].cast(field.dataType) for field in common_fields)
    )
    assert_rows_equal(
        typed_df, result_df.select(*(field.name for field in common_fields)).collect()
    )


@pytest.mark.parametrize("job", ["one_hot_categories", "model_matrix"])
def test_published_wide_table_matches_long_format_result(run_job, job):
    long_df, folder = run_job(job)
    assert_rows_equal(
        long_df, pd.read_parquet(folder / job).melt("ccn").itertuples(index=False)
    )


def test_target_correlation_publishes_full_matrix(run_job):
    ranking_df, folder = run_job("target_correlation")
    assert (
        len(read_csv_folder(folder / "model_correlations"))
        == ranking_df.count() ** 2
        > 0
    )


def test_every_roster_row_is_accepted_or_quarantined_with_raw_values(run_job):
    _, folder = run_job("validate_roster")
    accepted = read_csv_folder(folder / "accepted")
    quarantined = read_csv_folder(folder / "quarantined")
    source_values = {
        str(row["row_no"]): (row["state"] or "", row["qm_rating"] or "")
        for row in generate_extract_rows("provider_info")
    }
    written_values = [
        (record["row_no"], (record["state"], record["qm_rating"]))
        for record in accepted + quarantined
    ]
    assert sorted(written_values) == sorted(source_values.items())
    assert len({record["ccn"] for record in accepted}) == len(accepted) > 0
    assert all(record["reasons"] for record in quarantined)


@pytest.mark.parametrize("job", ["scan_csv_files", "gold_table_from_files"])
def test_unusable_files_are_listed(run_job, datasets, job):
    _, folder = run_job(job)
    status_by_file = {
        int(record["file_id"]): record["status"]
        for record in read_csv_folder(folder / "unusable_files")
    }
    assert (
        status_by_file
        == run_sql_file(datasets["odd"], "unusable_files")
        .set_index("file_id")
        .status.to_dict()
    )


def test_date_column_types_are_inferred_per_file(run_job, tmp_path):
    contents = ["ccn,Survey\n20250102,1/2/2025\n2,soon\n", "ccn,Survey\n3,Fire\n"]
    files = [
        {"file_id": file_id, "kind": "survey_dates", "content": text}
        for file_id, text in enumerate(contents)
    ]
    profile_df, folder = run_job(
        "promote_date_columns", write_tables(tmp_path / "in", {"extract_files": files})
    )
    assert_rows_equal(
        profile_df.sparkSession.read.parquet(str(folder / "typed_survey_cells")),
        [
            (0, 1, "ccn", None, "20250102"),
            (0, 1, "survey", datetime(2025, 1, 2), None),
            (0, 2, "ccn", None, "2"),
            (0, 2, "survey", None, None),
            (1, 1, "ccn", None, "3"),
            (1, 1, "survey", None, "Fire"),
        ],
    )


def test_later_run_accepts_rebuilt_benchmarks(spark, run_job, datasets):
    _, folder = run_job("rebuild_benchmarks")
    tables = TableFolder(spark, datasets["odd"])
    extracts = tables.extracts(["provider_info", "qm_claims", "qm_mds"])
    settings = load_settings(tables)
    benchmarks = read_extracts(spark, folder, {"state_us_averages": "benchmarks"})
    peer_scored_df = assemble_extracts(extracts, settings).where("state IS NOT NULL")
    assert_rows_equal(
        assemble_extracts(extracts | benchmarks, settings).where("state IS NOT NULL"),
        peer_scored_df.collect(),
    )
