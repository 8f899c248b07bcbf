"""Jobs that process the archive of delivered CSV files. Invalid files are skipped and never fail a job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from featuretable.functions.keys import normalize_key
from featuretable.plans.archive.extracts import (
    ARCHIVED_EXTRACTS,
    read_archived_extract,
    column_roles,
    sum_count_columns,
    filter_by_extract,
    profile_date_columns,
    build_typed_cells,
)
from featuretable.plans.events.citations import severity_totals
from featuretable.plans.events.penalties import penalty_totals
from featuretable.plans.events.surveys import latest_survey_dates, with_recency
from featuretable.plans.gold.queries import load_settings
from featuretable.plans.gold.run import SURVEY_TOTALS_OUTPUT, publish_gold
from featuretable.plans.layouts import MEASURE_ROLES
from featuretable.plans.measures.panel import MEASURE_SOURCES, typed_measures
from featuretable.plans.roster.cleaning import build_facilities
from featuretable.plans.settings import RELEASE_DATE, WINDOW_MONTHS
from featuretable.runtime import materialize
from featuretable.sources.archive import (
    list_header_columns,
    parse_files,
    read_cells,
    read_records,
    materialize_files,
    filter_invalid_files,
)
from featuretable.sources.sinks import publish, write_parquet
from featuretable.sources.tables import TableFolder


def _load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).table("extract_files")


def _load_files(spark: SparkSession, data_dir: str, *extracts: str) -> DataFrame:
    """Load and parse the files of the named extracts, or all files if none are given."""
    archive_df = _load_archive(spark, data_dir)
    return parse_files(
        filter_by_extract(archive_df, *extracts) if extracts else archive_df
    ).drop("content")


def _load_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_archived_extract(_load_files(spark, data_dir, name), name)


def unusable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that yield no records, with the reason in ``status``, so that their offices can resend them."""
    return filter_invalid_files(parse_files(_load_archive(spark, data_dir))).drop(
        "content"
    )


def scan_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all cells of the valid files as strings, and publish the list of invalid files as CSV."""
    files_df = materialize_files(_load_files(spark, data_dir))
    publish({"unusable_files": filter_invalid_files(files_df)}, output_dir)
    return read_cells(files_df).select(
        "file_id", "record_no", "column_no", "column_name", "cell"
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each file's header to snake_case and flag column names that collide within a file."""
    return list_header_columns(_load_archive(spark, data_dir))


def resolve_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column matched to each role (key, date, amount, etc.) per file, to verify the header matching."""
    return column_roles(parse_files(_load_archive(spark, data_dir)))


def promote_date_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer which date-like columns of each survey file contain dates, and publish the typed cells."""
    files_df = materialize_files(_load_files(spark, data_dir, "survey_dates"))
    profile_df = materialize(profile_date_columns(files_df))
    publish(
        {"typed_survey_cells": build_typed_cells(files_df, profile_df)},
        output_dir,
        write_parquet,
    )
    return profile_df


def roster_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per facility from its first roster record. Columns missing from that record's file are null."""
    listings_df = _load_extract(spark, data_dir, "provider_info")
    return build_facilities(listings_df, states=TableFolder(spark, data_dir).states)


def penalty_rollup_from_files(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RELEASE_DATE,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Aggregate recent penalties across all penalty files, resolving the date, amount and denial columns per file."""
    return penalty_totals(
        _load_extract(spark, data_dir, "penalties"), as_of, window_months
    )


def severity_rollup_from_files(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RELEASE_DATE,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Count and weight recent citations across all citation files, resolving the grade and date columns per file."""
    return severity_totals(
        _load_extract(spark, data_dir, "health_citations"), as_of, window_months
    )


def survey_recency_from_files(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Find the latest health survey per key across files with any number of health date columns."""
    return with_recency(
        latest_survey_dates(_load_extract(spark, data_dir, "survey_dates")), as_of
    )


def survey_totals_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the count-like columns of the survey summary files, grouped by key and column name."""
    return sum_count_columns(_load_files(spark, data_dir, "survey_summary"))


def measures_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all measure files into one typed long-format table, without adjusting signs or dropping records."""
    records_df = read_records(
        _load_files(spark, data_dir, *MEASURE_SOURCES), MEASURE_ROLES
    )
    return typed_measures(
        records_df.withColumnRenamed("kind", "source"),
        ["file_id", "record_no", "source"],
    )


def gold_table_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Build and publish Gold from the archive, scoring measures against peers. Records without a key are dropped.

    Files are parsed once and materialized, partitioned by kind, so each domain scans only its own partitions.
    """
    files_df = materialize_files(_load_files(spark, data_dir), partition_by=["kind"])
    has_key = normalize_key("provider_number").isNotNull()
    extracts = {
        name: read_archived_extract(files_df, name).filter(has_key)
        for name in ARCHIVED_EXTRACTS
    }
    extra_outputs = {
        SURVEY_TOTALS_OUTPUT: sum_count_columns(files_df),
        "unusable_files": filter_invalid_files(files_df),
    }
    return publish_gold(
        spark,
        extracts,
        output_dir,
        load_settings(TableFolder(spark, data_dir), as_of),
        extra_outputs,
    ).gold
