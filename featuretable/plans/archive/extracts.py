"""Conversion of parsed archive files into the string-typed extracts that the other jobs consume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.dates import parse_date
from featuretable.functions.headers import (
    exact_role,
    match_names_column,
    resolve_roles_column,
)
from featuretable.functions.numbers import parse_number
from featuretable.operators.clean import DATE_COLUMN_PATTERNS
from featuretable.operators.combine import join_group_statistics
from featuretable.operators.rollup import roll_up, sum_or_zero
from featuretable.plans.facility_key import with_required_ccn
from featuretable.plans.layouts import (
    COUNT_COLUMN_PATTERNS,
    GOLD_EXTRACTS,
    HEALTH_DATE_PATTERNS,
    KEY_ROLE,
    LAYOUTS,
)
from featuretable.plans.roster.cleaning import FREE_TEXT_COLUMNS, SPINE_COLUMNS
from featuretable.sources.archive import read_cells, read_records, filter_valid_files

ROSTER_ROLES = (
    KEY_ROLE,
    *map(exact_role, dict.fromkeys((*FREE_TEXT_COLUMNS, *SPINE_COLUMNS))),
)

# Gold input extracts that can be delivered as files.
ARCHIVED_EXTRACTS = tuple(name for name in GOLD_EXTRACTS if LAYOUTS[name].kind)


def filter_by_extract(files_df: DataFrame, *names: str) -> DataFrame:
    """Keep the files that belong to the named extracts."""
    return files_df.filter(F.col("kind").isin([LAYOUTS[name].kind for name in names]))


def read_archived_extract(files_df: DataFrame, name: str) -> DataFrame:
    """Read an extract's records from its valid files with standard column names, ordered by file, then record."""
    files_df = filter_by_extract(files_df, name)
    if name == "survey_dates":
        dates_df = read_cells(
            files_df,
            match_names_column("column_names", HEALTH_DATE_PATTERNS),
            [KEY_ROLE],
        )
        return dates_df.select(
            "provider_number", F.col("cell").alias("health_survey_date")
        )
    roles = ROSTER_ROLES if name == "provider_info" else LAYOUTS[name].roles
    records_df = read_records(files_df, roles)
    return records_df.select(
        F.struct("file_id", "record_no").alias("row_no"),
        *(role.column for role in roles)
    )


def column_roles(files_df: DataFrame) -> DataFrame:
    """Return the matched column, or null, per valid file and role of its kind. Every kind has at least a key role."""
    roles_by_kind = (
        F.when(
            F.col("kind") == layout.kind,
            resolve_roles_column("column_names", layout.roles),
        )
        for layout in LAYOUTS.values()
        if layout.kind
    )
    resolved_roles = F.coalesce(
        *roles_by_kind, resolve_roles_column("column_names", [KEY_ROLE])
    )
    return filter_valid_files(files_df).select(
        "file_id", F.explode(resolved_roles).alias("role", "column_name")
    )


def sum_count_columns(files_df: DataFrame) -> DataFrame:
    """Sum the parseable values of count-like survey summary columns into a ``total`` per key and column name."""
    key_col = resolve_roles_column("column_names", [KEY_ROLE])[KEY_ROLE.name]
    count_cols = F.array_except(
        match_names_column("column_names", COUNT_COLUMN_PATTERNS), F.array(key_col)
    )
    cells_df = with_required_ccn(
        read_cells(
            filter_by_extract(files_df, "survey_summary"), count_cols, [KEY_ROLE]
        )
    )
    return roll_up(
        cells_df.withColumn("total", parse_number("cell")),
        ["ccn", "column_name"],
        {"total": sum_or_zero},
    )


def _date_like_columns() -> Column:
    return match_names_column("column_names", DATE_COLUMN_PATTERNS)


def profile_date_columns(files_df: DataFrame) -> DataFrame:
    """Count non-null and parseable cells per valid file and date-like column, and flag columns to cast to timestamp."""
    cells_df = read_cells(files_df, _date_like_columns(), keep_empty=True).filter(
        "column_name IS NOT NULL"
    )
    return (
        cells_df.withColumn("moment", parse_date("cell"))
        .groupBy("file_id", "column_name")
        .agg(
            F.count("cell").alias("filled_cells"),
            F.count("moment").alias("date_cells"),
            (F.count("moment") > 0).alias("promoted"),
            F.min("moment").alias("earliest"),
            F.max("moment").alias("latest"),
        )
    )


def build_typed_cells(files_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Return each cell of the valid files as ``timestamp`` if the profile promotes its column, otherwise as ``text``."""
    date_columns_df = (
        profile_df.filter("promoted")
        .groupBy("file_id")
        .agg(F.collect_list("column_name").alias("date_columns"))
    )
    cells_df = read_cells(
        join_group_statistics(files_df, date_columns_df, ["file_id"]),
        carry=["date_columns"],
    )
    is_date = F.coalesce(
        F.array_contains("date_columns", F.col("column_name")), F.lit(False)
    )
    return cells_df.select(
        "file_id",
        "record_no",
        "column_name",
        F.when(is_date, parse_date("cell")).alias("timestamp"),
        F.when(~is_date, F.col("cell")).alias("text"),
    )
