"""Compare each job whose result can be expressed exactly in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import featuretable
from featuretable.expected_sql import build_statement
from featuretable.jobs import JOBS
from featuretable.sources import archive
from tests.support import assert_matches_sql

SQL_FILES = {path.stem for path in Path(featuretable.__file__).parent.rglob("*.sql")}

# Incremental jobs must produce the same final result as their batch equivalents.
BATCH_EQUIVALENTS = {
    "gold_table_refresh": "gold_features",
    "stream_penalty_rollup": "penalty_rollup",
}
SQL_FILE_BY_JOB = {name: name for name in JOBS if name in SQL_FILES} | BATCH_EQUIVALENTS

# Jobs that fit statistics or report on a fixed set of items, and so could break on blank or empty input.
EMPTY_INPUT_SENSITIVE_JOBS = (
    "run_report",
    "gold_table_from_files",
    "target_correlation",
    "correlation_matrix",
    "measure_correlations",
    "impute_by_column_type",
    "one_hot_categories",
    "standard_scale",
    "iqr_filter",
    "out_of_fold_scaling",
    "rare_cutoff_sweep",
    "audit_rules",
    "domain_coverage",
    "parse_loss_report",
    "measure_outliers",
    "trim_outliers_until_stable",
    "stream_file_ingest",
    "stream_penalty_rollup",
    "sparse_feature_vectors",
    "event_history_store",
    "trace_source_rows",
    "event_history_corrections",
    "encode_later_facilities",
    "gold_table_corrections",
    "latest_measure_changes",
)

CASES = [
    (dataset, name) for dataset in ("sample", "odd") for name in SQL_FILE_BY_JOB
] + [
    (dataset, name)
    for dataset in ("blank", "empty")
    for name in EMPTY_INPUT_SENSITIVE_JOBS
]


@pytest.fixture(scope="module")
def comparisons(spark, datasets, request):
    """Yield a future per selected comparison, run concurrently because one small job leaves most cores idle."""

    def compare(dataset: str, name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, str(datasets[dataset])),
            build_statement(SQL_FILE_BY_JOB[name]),
            datasets[dataset],
        )

    selected_cases = (
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "scan_csv_files",
        "promote_date_columns",
        "gold_table_from_files",
        "stream_file_ingest",
    ],
)
def test_chunking_large_files_preserves_results(spark, datasets, monkeypatch, name):
    monkeypatch.setattr(archive, "LARGE_FILE_BYTES", 7)
    monkeypatch.setattr(archive, "CHUNK_RECORDS", 4)
    assert_matches_sql(
        JOBS[name](spark, str(datasets["odd"])), build_statement(name), datasets["odd"]
    )
