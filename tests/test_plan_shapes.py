"""Tests for the physical plan properties that determine whether jobs scale to very large extracts."""

import re
import uuid
from datetime import datetime

import pytest

from featuretable.jobs import JOBS
from featuretable.operators.impute import impute_group_median
from featuretable.plans.events.citations import severity_totals
from featuretable.plans.settings import RELEASE_DATE
from featuretable.sources.deliveries import is_received_between
from featuretable.sources.tables import TableFolder
from tests.support import get_physical_plan


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture(scope="module")
def plan_of(spark, datasets):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda name: get_physical_plan(JOBS[name](session, str(datasets["odd"])))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("clean_free_text", 0),
        ("normalize_categories", 0),
        ("recent_penalties", 0),
        ("clip_proportions", 0),
        ("scan_csv_files", 0),
        ("resolve_column_roles", 0),
        ("measures_from_files", 0),
        ("latest_measures", 1),
        ("last_listed_measures", 1),
        ("penalty_rollup_from_files", 1),
        ("roster_from_files", 1),
        ("normalize_keys", 1),
        ("recent_weighted_citations", 1),
    ],
)
def test_shuffle_count(plan_of, job, shuffles):
    assert operators(plan_of(job)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "job",
    [
        "assemble_features",
        "audit_keys",
        "conflicting_measures",
        "point_in_time_features",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_windows(plan_of, job):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Window", " ".join(operators(plan_of(job)))
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [("lookback_sweep", 3), ("point_in_time_features", 4), ("parse_loss_report", 9)],
)
def test_each_extract_is_scanned_once(plan_of, job, scans):
    assert operators(plan_of(job)).count("Scan") == scans


def test_rollup_prunes_columns_and_parses_each_date_once(spark, datasets):
    plan = get_physical_plan(
        severity_totals(
            TableFolder(spark, datasets["odd"]).extract("health_citations"),
            RELEASE_DATE,
            36,
        )
    )
    assert (
        "ReadSchema: struct<provider_number:string,survey_date:string,scope_severity_code:string>"
        in plan
    )
    assert plan.count("try_cast") == 1


def test_archive_jobs_push_down_kind_filter_and_split_each_file_once(plan_of):
    plan = plan_of("penalty_rollup_from_files")
    assert "EqualTo(kind,penalties)" in plan
    assert plan.count("regexp_extract_all(content") == 1


def test_delivery_period_filter_is_pushed_down(spark, datasets):
    july_filter = is_received_between(datetime(2025, 7, 1), datetime(2025, 8, 1))
    delivery_df = (
        TableFolder(spark, datasets["odd"]).extract("qm_mds").filter(july_filter)
    )
    assert "GreaterThanOrEqual(received_at" in get_physical_plan(delivery_df)


def test_imputing_more_columns_adds_no_plan_operators(spark):
    df = spark.range(9).selectExpr(
        "id % 2 AS key", *(f"nullif(id, {i}) AS x{i}" for i in range(6))
    )
    plans = [
        operators(
            get_physical_plan(impute_group_median(df, df.columns[1:end], ["key"]))
        )
        for end in (2, 7)
    ]
    assert plans[0] == plans[1]


def count_source_scans(spark, source_pattern: str, action) -> int:
    """Run ``action`` and count its scans matching ``source_pattern``, using the plans in Spark's SQL status store."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_description = f"counting scans {uuid.uuid4()}"
    spark.sparkContext.setJobDescription(job_description)
    try:
        action()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    recent_executions = status_store.executionsList().takeRight(100)
    executions = (recent_executions.apply(i) for i in range(recent_executions.size()))
    node_descriptions = (
        node.desc()
        for execution in executions
        if execution.description() == job_description
        for nodes in [status_store.planGraph(execution.executionId()).allNodes()]
        for node in map(nodes.apply, range(nodes.size()))
    )
    return sum(
        bool(re.search(source_pattern, description))
        for description in node_descriptions
    )


@pytest.mark.parametrize(
    ("job", "raw_column", "tables"),
    [
        ("measures_long", "measure_value", 2),
        ("measure_outliers", "measure_value", 2),
        ("run_report", "measure_value", 2),
        ("scan_csv_files", "content", 1),
        ("survey_totals_from_files", "content", 1),
    ],
)
def test_job_scans_each_large_table_once_end_to_end(
    spark, datasets, job, raw_column, tables
):
    source_pattern = rf"FileScan parquet \[[^]]*\b{raw_column}#"
    assert (
        count_source_scans(
            spark,
            source_pattern,
            lambda: JOBS[job](spark, str(datasets["odd"])).collect(),
        )
        == tables
    )


def test_gold_features_triggers_fewer_than_thirty_spark_jobs(spark, datasets):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "counting jobs")
    try:
        JOBS["gold_features"](spark, str(datasets["sample"])).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("counting jobs")) < 30
    )
