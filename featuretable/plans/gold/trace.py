"""Row-level lineage for Gold, so that a disputed feature can be traced back to its source rows.

The trace is built from the same summaries as Gold. They are joined back to the source rows without shuffling those
rows. The exception is the join of measure rows to the latest row of their series, which is split if a series is skewed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.dates import is_recent
from featuretable.operators.combine import union_all
from featuretable.plans.events.citations import weighted_citations
from featuretable.plans.events.incentives import MULTIPLIER_COLUMN
from featuretable.plans.events.penalties import typed_penalties
from featuretable.plans.events.surveys import LAST_SURVEY, with_health_survey_date
from featuretable.plans.facility_key import join_ccn_lookup, with_ccn
from featuretable.plans.gold.features import (
    BENCHMARKS_EXTRACT,
    measure_zscores,
    require_roster,
)
from featuretable.plans.gold.summaries import (
    Tables,
    summarize_domains,
    normalize_date_formats,
)
from featuretable.plans.measures.panel import MEASURE_SOURCES, SERIES_KEY
from featuretable.plans.settings import Settings
from featuretable.runtime import broadcast_if_small, materialize

# Reasons a row can be excluded from Gold, in order of precedence.
EXCLUSION_REASONS = (
    "no_key",
    "no_facility",
    "outside_window",
    "no_measure",
    "superseded",
    "no_value",
    "no_benchmark",
)

# A table's rows with the columns needed to classify them, and its table-specific exclusion conditions by reason.
RowsWithConditions = tuple[DataFrame, Mapping[str, Column]]


def _check_against_first_rows(
    df: DataFrame, name: str, first_rows_df: DataFrame, has_value: Column
) -> RowsWithConditions:
    lookup_df = first_rows_df.select(
        "ccn", F.col("row_no").alias("kept_row_no"), has_value.alias("has_value")
    )
    joined_df = join_ccn_lookup(df.select("row_no", "ccn"), lookup_df).withColumn(
        "kept_table", F.lit(name)
    )
    return joined_df, {
        "superseded": F.expr("row_no != kept_row_no"),
        "no_value": ~F.col("has_value"),
    }


def _check_against_latest_surveys(
    df: DataFrame, latest_df: DataFrame
) -> RowsWithConditions:
    joined_df = join_ccn_lookup(
        with_health_survey_date(df),
        latest_df.withColumnRenamed(LAST_SURVEY, "kept_date"),
    )
    return joined_df, {
        "superseded": F.col(LAST_SURVEY) < F.col("kept_date"),
        "no_value": F.isnull(LAST_SURVEY),
    }


def _latest_row_status(
    summaries: Tables, benchmarks: DataFrame | None, settings: Settings
) -> DataFrame:
    """Return the table and row number of each series' latest row, and whether it has a value and a score."""
    source_table = F.coalesce(
        *(
            F.when(F.col("source") == source, name)
            for name, source in MEASURE_SOURCES.items()
        )
    )
    latest_df = measure_zscores(
        summaries, benchmarks, settings, carry=["source", "row_no"]
    ).select(
        *SERIES_KEY,
        source_table.alias("kept_table"),
        F.col("row_no").alias("kept_row_no"),
        F.isnotnull("value").alias("has_value"),
        F.isnotnull(F.coalesce("qm_z_state", "qm_z_us")).alias("has_score"),
    )
    return broadcast_if_small(latest_df)


def _check_against_latest_rows(
    df: DataFrame, name: str, latest_df: DataFrame
) -> RowsWithConditions:
    return df.select("row_no", *SERIES_KEY).join(latest_df, list(SERIES_KEY), "left"), {
        "no_measure": F.isnull("measure_id"),
        "superseded": (F.col("kept_table") != name) | F.expr("row_no != kept_row_no"),
        "no_value": ~F.col("has_value"),
        "no_benchmark": ~F.col("has_score"),
    }


def _assign_outcomes(
    name: str, df: DataFrame, conditions: Mapping[str, Column], roster: DataFrame
) -> DataFrame:
    joined_df = join_ccn_lookup(df, roster.selectExpr("ccn", "true AS is_facility"))
    conditions = {
        "no_key": F.isnull("ccn"),
        "no_facility": F.isnull("is_facility"),
        **conditions,
    }
    reason_exprs = (
        F.when(conditions[reason], reason)
        for reason in EXCLUSION_REASONS
        if reason in conditions
    )
    outcome = F.coalesce(*reason_exprs, F.lit("used"))

    def column_or_null(column: str, data_type: str) -> Column:
        return (F.col(column) if column in df.columns else F.lit(None)).cast(data_type)

    return joined_df.select(
        F.lit(name).alias("table_name"),
        column_or_null("row_no", "bigint").alias("row_no"),
        "ccn",
        outcome.alias("outcome"),
        F.when(outcome == "superseded", column_or_null("kept_table", "string")).alias(
            "kept_table"
        ),
        F.when(outcome == "superseded", column_or_null("kept_row_no", "bigint")).alias(
            "kept_row_no"
        ),
    )


def trace_rows(extracts: Tables, settings: Settings) -> DataFrame:
    """Return the ``outcome`` of every row in the extracts that feed Gold. Row numbers must be integers.

    The outcome is ``used`` or the first of the ``EXCLUSION_REASONS`` that applies. A superseded row with a row number
    also identifies the row kept in its place, in ``kept_table`` and ``kept_row_no``. With benchmarks, the used rows
    alone reproduce Gold. Without them, ``no_benchmark`` marks a value that has no peers to compare against.
    """
    require_roster(extracts)
    summaries = summarize_domains(extracts, settings)
    roster = summaries["roster"] = materialize(summaries["roster"])
    latest_df = (
        _latest_row_status(summaries, extracts.get(BENCHMARKS_EXTRACT), settings)
        if "measures" in summaries
        else None
    )

    def check_against_window(
        events_df: DataFrame, date_column: str
    ) -> RowsWithConditions:
        return events_df, {
            "outside_window": ~is_recent(
                date_column, settings.as_of, settings.window_months
            )
        }

    checks = {
        "provider_info": lambda df, name: _check_against_first_rows(
            df, name, roster, F.lit(True)
        ),
        "penalties": lambda df, _: check_against_window(
            typed_penalties(df), "issued_date"
        ),
        "survey_dates": lambda df, _: _check_against_latest_surveys(
            df, summaries["surveys"]
        ),
        "health_citations": lambda df, _: check_against_window(
            weighted_citations(df), "survey_date"
        ),
        "vbp_performance": lambda df, name: _check_against_first_rows(
            df, name, summaries["incentives"], F.isnotnull(MULTIPLIER_COLUMN)
        ),
    } | dict.fromkeys(
        MEASURE_SOURCES,
        lambda df, name: _check_against_latest_rows(df, name, latest_df),
    )
    return union_all(
        _assign_outcomes(name, *checks[name](with_ccn(extract), name), roster)
        for name, extract in normalize_date_formats(extracts, settings).items()
        if name in checks
    )
