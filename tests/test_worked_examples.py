"""Test report and history jobs on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime

import pytest

from featuretable.jobs import JOBS
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal, read_csv_folder

OLD_TIMESTAMP = datetime(2020, 1, 1)
MEASURE_COLUMNS = "provider_number measure_id measure_value period_end"


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts, defaulting `row_no` to the 1-based position and `received_at` to `OLD_TIMESTAMP`."""
    return [
        {"row_no": n, "received_at": OLD_TIMESTAMP} | dict(zip(columns.split(), row))
        for n, row in enumerate(values, 1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables. Omitted tables are empty, except `state_codes`."""

    def run_job(job: str, *args, **tables):
        states = [{"state": state, "region_name": "South"} for state in ("AL", "TX")]
        return JOBS[job](
            spark,
            str(write_tables(tmp_path / "in", {"state_codes": states} | tables)),
            *args,
        )

    return run_job


def test_snapshot_includes_only_records_received_before_cutoff(run):
    may_start = datetime(2025, 5, 1)
    june_end = datetime(2025, 6, 30)
    result = run(
        "point_in_time_features",
        provider_info=rows(
            "provider_number number_of_certified_beds received_at",
            ("1", "50", june_end),
            ("1", "100", may_start),
        ),
        penalties=rows(
            "provider_number issued_date fine_amount payment_denial received_at",
            ("1", "2022-08-01", "10", "Y"),
            ("1", "2024-01-01", "5", "N", june_end),
        ),
        health_citations=rows(
            "provider_number survey_date scope_severity_code", ("1", None, "G")
        ),
        survey_dates=rows(
            "provider_number health_survey_date received_at",
            ("1", "2025-06-20"),
            ("1", "2025-06-29", june_end),
        ),
    )
    assert_rows_equal(
        result,
        [
            (date(2025, 6, 30), "000001", 1, 10, 1, 4, 10),
            (date(2025, 9, 30), "000001", 1, 5, 0, 8, 93),
        ],
    )


def test_longer_lookback_windows_count_more_events(run):
    result = run(
        "lookback_sweep",
        provider_info=rows("provider_number number_of_certified_beds", ("1", "200")),
        penalties=rows(
            "provider_number issued_date fine_amount payment_denial",
            ("1", "2024-10-05", "junk", "N"),
            ("1", "2024-10-04", "7", "Y"),
            ("2", "2025-09-01", "9", "Y"),
        ),
        health_citations=rows(
            "provider_number survey_date scope_severity_code",
            ("1", "2030-01-01", "D"),
            ("1", "2021-01-01", "J"),
        ),
    )
    expected = [
        (6, None, None, None, 2, 1),
        (12, 1, 0, 0, 2, 1),
        (24, 2, 7, 1, 2, 1),
        (36, 2, 7, 1, 2, 1),
        (60, 2, 7, 1, 10, 5),
    ]
    assert_rows_equal(result, [("000001", *row) for row in expected])


def test_later_periods_do_not_change_earlier_scores(run):
    result = run(
        "score_history",
        provider_info=rows(
            "provider_number state", ("1", "AL"), ("2", "AL"), ("3", "TX")
        ),
        measure_dictionary=[{"measure_id": "FALLS", "lower_is_better": True}],
        qm_claims=rows(
            MEASURE_COLUMNS,
            *((key, "FALLS", f"{key}0", "2025-03-31") for key in "123"),
            ("3", "FALLS", "99", None),
        ),
        qm_mds=rows(
            MEASURE_COLUMNS,
            ("1", "FALLS", "NA", "2025-06-30"),
            ("2", "FALLS", "99", "2025-09-30"),
        ),
    )
    march = date(2025, 3, 31)
    june = date(2025, 6, 30)
    z = 0.5**0.5
    march_rows = [
        (march, "000001", 1, z, 1),
        (march, "000002", 1, -z, 0),
        (march, "000003", 1, None, -1),
    ]
    assert_rows_equal(
        result,
        [
            *march_rows,
            (june, "000001", 0, None, None),
            (june, "000002", 1, None, z),
            (june, "000003", 1, None, -z),
        ],
    )


def test_rare_category_cutoff_sweep(run):
    counties = ["Adams", " Adams ", "adams", None, *["Baker"] * 5]
    providers = [
        *((str(key), county) for key, county in enumerate(counties)),
        ("0", "adams"),
    ]
    result = run(
        "rare_cutoff_sweep", provider_info=rows("provider_number county", *providers)
    )
    high_cutoffs = (10, 25, 50, 100, 500)
    county_rows = [
        (2, 2, 1, 7, 1, 1),
        (5, 1, 2, 5, 3, 1),
        *((cutoff, 0, 3, 0, 8, 1) for cutoff in high_cutoffs),
    ]
    assert_rows_equal(
        result,
        [("county", *row) for row in county_rows]
        + [("zip", cutoff, 0, 0, 0, 0, 9) for cutoff in (2, 5, *high_cutoffs)],
    )


def test_audit_flags_malformed_duplicate_and_missing_keys(run):
    result = run(
        "audit_keys",
        provider_info=rows(
            "provider_number", ("14E247",), ("000014",), ("000002",), ("N/A",), ("x",)
        ),
    )
    expected = [
        (1, "not_six_digits", "14E247", "000014", 2, 2, True),
        (1, "repeated", "14E247", "000014", 2, 2, True),
        (2, "repeated", "000014", "000014", 2, 2, False),
        (4, "no_key", None, None, None, None, False),
        (5, "no_key", "x", None, None, None, False),
    ]
    assert_rows_equal(result, expected)


def test_domain_coverage(run):
    result = run(
        "domain_coverage",
        provider_info=rows("provider_number", *zip(["1", "01", "2", "3", None])),
        penalties=rows(
            "provider_number", *zip(["1", "1.0", "9", "09", "8", "pending"])
        ),
    )
    empty_domains = (
        "survey_dates",
        "survey_summary",
        "health_citations",
        "vbp_performance",
        "qm_claims",
        "qm_mds",
    )
    assert_rows_equal(
        result,
        [
            ("penalties", 6, 1, 3, 2, 1, 2),
            *((name, 0, 0, 0, 0, 0, 3) for name in empty_domains),
        ],
    )


def test_reports_parse_failures_per_column(run):
    raw_values = zip(
        ["2025-02-30", "soon", "soon", "1/2/2025", None],
        ["(5)", "1d", "$1,200.50", "N/A", ""],
    )
    result = run(
        "parse_loss_report", penalties=rows("issued_date fine_amount", *raw_values)
    )
    expected = [
        ("penalties", "issued_date", "date", 1, 1, 3, "soon"),
        ("penalties", "fine_amount", "number", 2, 1, 2, "(5)"),
    ]
    assert_rows_equal(result.filter("missing + parsed + unreadable > 0"), expected)
    assert result.count() == 28


def test_reports_conflicting_measure_values(run):
    result = run(
        "conflicting_measures",
        qm_claims=rows(
            MEASURE_COLUMNS,
            ("1", "M", "1", "2025-03-31"),
            ("01", "M", "3%", "3/31/2025"),
            ("2", "M", "5", "20250331"),
        ),
        qm_mds=rows(
            MEASURE_COLUMNS,
            ("1", "M", "NA", "20250331"),
            ("2", "M", "5.0", "20250331"),
            ("2", "M", "6", None),
        ),
    )
    assert_rows_equal(
        result, [("000001", "M", datetime(2025, 3, 31), 3, 2, 1, 3, True, None)]
    )


def test_missingness_report_includes_imputation_source(run):
    providers = zip(
        "12345", ["AL", "AL", "AL", "TX", "ZZ"], ["10", "30", None, None, "100"]
    )
    result = run(
        "missingness_by_state",
        provider_info=rows(
            "provider_number state number_of_certified_beds", *providers
        ),
    )
    beds_df = result.filter("feature = 'number_of_certified_beds'").drop("feature")
    assert_rows_equal(
        beds_df,
        [
            ("AL", 3, 1, 1 / 3, 20, "state"),
            ("TX", 1, 1, 1, 25, "overall"),
            ("Unknown", 1, 0, 0, None, None),
        ],
    )
    assert_rows_equal(
        result.filter("feature = 'qm_domain_z_us' AND state = 'AL'"),
        [("AL", "qm_domain_z_us", 3, 3, 1, None, None)],
    )


def test_outliers_are_strictly_outside_iqr_bounds(run):
    result = run(
        "measure_outliers",
        qm_claims=rows(
            MEASURE_COLUMNS,
            *(("1", "M", value) for value in ("-1", "2", "3", "4", "junk")),
        ),
        qm_mds=rows(
            MEASURE_COLUMNS, (None, "M", "7.5"), ("1", "m", "99"), ("1", None, "99")
        ),
    )
    assert_rows_equal(result, [("mds", 1, None, "M", 7.5, -1, 7)])


def test_aggregates_totals_from_survey_summary_files(run):
    files = rows(
        "file_id kind content",
        (
            1,
            "survey_summary",
            "CCN,Complaint Count,Note\n1,2,9\n1,2,9\n2,<11,9\n,5,9\n",
        ),
        (2, "survey_summary", "complaint_count,Tags,ccn\n3,4,01\n"),
        (3, "survey_summary", "ccn,tags\n1,100,too long\n"),
        (4, "penalties", "ccn,tags\n1,100\n"),
    )
    expected = [
        ("000001", "complaint_count", 7),
        ("000001", "tags", 4),
        ("000002", "complaint_count", 0),
    ]
    assert_rows_equal(run("survey_totals_from_files", extract_files=files), expected)


def test_monthly_severity(run):
    citations = [
        ("1", "2025-01-31", "J"),
        ("1", "1/1/2025", "d"),
        ("1", None, "L"),
        ("9", "20190205", None),
        (None, "2019-02-01", "L"),
    ]
    result = run(
        "stream_monthly_severity",
        provider_info=rows("provider_number state", ("1", "al"), ("1", "TX")),
        health_citations=rows(
            "provider_number survey_date scope_severity_code", *citations
        ),
    )
    assert_rows_equal(
        result,
        [("AL", date(2025, 1, 1), 2, 10, 1), ("Unknown", date(2019, 2, 1), 2, 8, 1)],
    )


def test_daily_data_quality_metrics(run):
    evening = datetime(2025, 3, 30, 23, 59)
    result = run(
        "stream_daily_quality",
        qm_claims=rows(MEASURE_COLUMNS, ("000001", "M", "NA", "2020-01-01")),
        qm_mds=rows(
            f"{MEASURE_COLUMNS} received_at",
            ("1", "M", "<11", "2025-03-31", evening),
            ("x", "M", "1", "soon", evening),
        ),
    )
    assert_rows_equal(
        result,
        [
            ("claims", date(2020, 1, 1), 1, 0, 0, 0, 0, 0),
            ("mds", date(2025, 3, 30), 2, 1, 1, 1, 1, 1),
        ],
    )


def test_negates_lower_is_better_measures_with_large_dictionary(run):
    result = run(
        "measures_long",
        measure_dictionary=[
            {"measure_id": f"M{i}", "lower_is_better": True} for i in range(20_000)
        ],
        qm_mds=rows(
            MEASURE_COLUMNS,
            ("1", "M19999", "2"),
            ("1", "M20000", "3"),
            ("1", None, "4"),
        ),
    )
    assert_rows_equal(
        result.select("measure_id", "value"), [("M19999", -2), ("M20000", 3), (None, 4)]
    )


def test_gold_from_files_drops_records_without_valid_key(spark, run, tmp_path):
    content = "ccn,multiplier,measure_id,tags\n1,1,M,1\npending,1,M,1\n"
    kinds = (
        "roster",
        "penalties",
        "citations",
        "survey_dates",
        "survey_summary",
        "vbp",
        "mds",
    )
    files = rows(
        "file_id kind content",
        *((file_id, kind, content) for file_id, kind in enumerate(kinds)),
    )
    run("gold_table_from_files", str(tmp_path / "out"), extract_files=files)
    output_dir = tmp_path / "out"
    keys = [
        [record["ccn"] for record in read_csv_folder(table_dir)]
        for table_dir in output_dir.glob("clean_*")
    ]
    assert keys == [["000001"]] * 8
    assert "Roster rows: 1" in (output_dir / "report.txt").read_text().splitlines()
