"""Test row-level lineage from the source extracts to the Gold table."""

from featuretable.plans.gold.trace import trace_rows
from featuretable.plans.settings import RELEASE_DATE, Settings
from tests.support import assert_rows_equal, make_df


def test_traces_rows_with_missing_extracts_and_no_benchmarks(spark):
    surveys = [
        ("1", "2025-01-02"),
        ("1", "Jan 2, 2025"),
        ("1", "2024-01-02"),
        ("1", "soon"),
        ("9", None),
        ("?", None),
    ]
    measures = [
        (1, "1", "A", "1", None),
        (2, "2", "A", "3", None),
        (3, "1", "B", "5", None),
        (4, "2", "A", "4", None),
    ]
    string_columns_ddl = "provider_number string, measure_id string, measure_value string, period_end string"
    extracts = {
        "provider_info": make_df(
            spark,
            "row_no long, provider_number string",
            [(5, "1"), (3, "001"), (4, "2")],
        ),
        "survey_dates": make_df(
            spark, "provider_number string, health_survey_date string", surveys
        ),
        "qm_mds": make_df(spark, f"row_no long, {string_columns_ddl}", measures),
    }
    survey_outcomes = [
        "used",
        "used",
        "superseded",
        "no_value",
        "no_facility",
        "no_key",
    ]
    assert_rows_equal(
        trace_rows(extracts, Settings(RELEASE_DATE, date_layouts=["MMM d, yyyy"])).drop(
            "ccn"
        ),
        [
            ("provider_info", 3, "used", None, None),
            ("provider_info", 4, "used", None, None),
            ("provider_info", 5, "superseded", "provider_info", 3),
            *(
                ("survey_dates", None, outcome, None, None)
                for outcome in survey_outcomes
            ),
            ("qm_mds", 1, "used", None, None),
            ("qm_mds", 2, "superseded", "qm_mds", 4),
            ("qm_mds", 3, "no_benchmark", None, None),
            ("qm_mds", 4, "used", None, None),
        ],
    )
