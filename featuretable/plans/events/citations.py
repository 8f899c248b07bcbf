"""Health inspection deficiencies, weighted by scope and severity grade."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretable.functions.codes import map_code_to_weight, extract_first_letter
from featuretable.functions.dates import parse_date
from featuretable.functions.expressions import with_pushdown_barrier
from featuretable.functions.numbers import rate_per_exposure
from featuretable.operators.impute import UNKNOWN
from featuretable.operators.rollup import roll_up_events, filter_lookback_window
from featuretable.plans.facility_key import with_required_ccn, with_ccn
from featuretable.plans.roster.cleaning import BEDS, attach_state

# Weight of each scope and severity grade, doubling with each level of harm.
GRADE_WEIGHTS = {
    "A": 1,
    "B": 1,
    "C": 1,
    "D": 2,
    "E": 2,
    "F": 2,
    "G": 4,
    "H": 4,
    "I": 4,
    "J": 8,
    "K": 8,
    "L": 8,
}

SEVERITY_SUM = "severity_weight_sum_36mo"
SEVERITY_RATE = "severity_rate_per_100_beds"
SEVERITY_TOTALS = {SEVERITY_SUM: F.sum}


def weighted_citations(extract: DataFrame) -> DataFrame:
    """Parse ``survey_date`` and add ``severity_letter`` and ``severity_weight`` to each citation."""
    return (
        extract.withColumn(
            "survey_date", with_pushdown_barrier(parse_date("survey_date"))
        )
        .withColumn(
            "severity_letter",
            extract_first_letter("scope_severity_code", GRADE_WEIGHTS),
        )
        .withColumn(
            "severity_weight", map_code_to_weight("severity_letter", GRADE_WEIGHTS)
        )
    )


def severity_contributions(extract: DataFrame) -> DataFrame:
    """Return the weighted citations with the weight renamed to the column that ``SEVERITY_TOTALS`` aggregates."""
    return weighted_citations(extract).withColumnRenamed(
        "severity_weight", SEVERITY_SUM
    )


def severity_totals(
    extract: DataFrame, as_of: date, window_months: int, by_day: bool = False
) -> DataFrame:
    """Compute ``citation_count`` and the total severity weight for each key with a citation in the lookback window."""
    recent_df = filter_lookback_window(
        severity_contributions(extract), "survey_date", as_of, window_months
    )
    citations_df = with_required_ccn(recent_df).withColumn("citation_count", F.lit(1))
    return roll_up_events(
        citations_df,
        ["ccn"],
        {"citation_count": F.sum, **SEVERITY_TOTALS},
        "survey_date",
        by_day,
    )


def with_severity_rate(totals: DataFrame) -> DataFrame:
    """Add the severity sum per 100 beds to normalize for facility size. The rate is null without a bed count."""
    rate = (
        rate_per_exposure(SEVERITY_SUM, BEDS, 100.0)
        if BEDS in totals.columns
        else F.lit(None).cast("double")
    )
    return totals.withColumn(SEVERITY_RATE, rate)


def monthly_severity(extract: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Aggregate dated citations by state and survey month: count, total weight and count at the maximum weight."""
    citations_df = attach_state(
        with_ccn(weighted_citations(extract).filter("survey_date IS NOT NULL")),
        roster_df,
    )
    return citations_df.groupBy(
        F.coalesce("state", F.lit(UNKNOWN)).alias("state"),
        F.trunc(F.col("survey_date").cast("date"), "month").alias("survey_month"),
    ).agg(
        F.count("*").alias("citation_count"),
        F.sum("severity_weight").alias("severity_weight_sum"),
        F.count_if(F.col("severity_weight") == max(GRADE_WEIGHTS.values())).alias(
            "top_weight_count"
        ),
    )
