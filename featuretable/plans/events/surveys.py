"""Facility inspection dates and survey summary counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.dates import days_since, latest_date, parse_date
from featuretable.functions.headers import match_names
from featuretable.operators.clean import parse_numbers
from featuretable.operators.rollup import roll_up, sum_or_zero
from featuretable.plans.facility_key import with_required_ccn
from featuretable.plans.layouts import COUNT_COLUMN_PATTERNS, HEALTH_DATE_PATTERNS

LAST_SURVEY = "last_health_survey_date"
DAYS_SINCE_SURVEY = "days_since_last_health_survey"
SURVEY_DATE_TOTALS = {LAST_SURVEY: F.max}


def with_health_survey_date(extract: DataFrame) -> DataFrame:
    """Add each row's latest date across the health survey date columns present in the extract."""
    dates = [
        parse_date(name) for name in match_names(extract.columns, HEALTH_DATE_PATTERNS)
    ]
    return extract.withColumn(LAST_SURVEY, latest_date(dates))


def latest_survey_dates(extract: DataFrame) -> DataFrame:
    """Return the latest health survey date per ``ccn``, or null if none of its rows has one."""
    return roll_up(
        with_health_survey_date(with_required_ccn(extract)), ["ccn"], SURVEY_DATE_TOTALS
    )


def with_recency(surveys: DataFrame, as_of: date | Column) -> DataFrame:
    """Add the number of whole days since the last health survey."""
    return surveys.withColumn(DAYS_SINCE_SURVEY, days_since(LAST_SURVEY, as_of))


def survey_totals(
    extract: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Sum ``columns`` per ``ccn``, defaulting to those matching ``COUNT_COLUMN_PATTERNS``. Unparseable values add 0."""
    columns = (
        match_names(extract.columns, COUNT_COLUMN_PATTERNS)
        if columns is None
        else columns
    )
    return roll_up(
        parse_numbers(with_required_ccn(extract), columns),
        ["ccn"],
        dict.fromkeys(columns, sum_or_zero),
    )
