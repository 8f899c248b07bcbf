"""Event features for multiple look-back windows or snapshot dates, computed in a single scan of each extract."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.dates import is_recent, start_of_day
from featuretable.operators.clean import parse_numbers
from featuretable.operators.combine import join_onto_spine
from featuretable.operators.rollup import roll_up_scenarios
from featuretable.plans.events.citations import (
    SEVERITY_RATE,
    SEVERITY_SUM,
    SEVERITY_TOTALS,
    severity_contributions,
    with_severity_rate,
)
from featuretable.plans.events.penalties import PENALTY_TOTALS, penalty_contributions
from featuretable.plans.events.surveys import (
    DAYS_SINCE_SURVEY,
    SURVEY_DATE_TOTALS,
    with_health_survey_date,
    with_recency,
)
from featuretable.plans.facility_key import with_required_ccn
from featuretable.plans.roster.cleaning import BEDS, build_facilities


def features_by_window(
    extracts: Mapping[str, DataFrame], as_of: date, windows: Sequence[int]
) -> DataFrame:
    """Compute penalty and severity features per facility and look-back window; null where the window has no events."""
    window_column = "window_months"

    def build_window_filters(date_column: str) -> dict[int, Column]:
        return {months: is_recent(date_column, as_of, months) for months in windows}

    spine = build_facilities(extracts["provider_info"], [BEDS]).withColumn(
        window_column, F.explode(F.lit(sorted(set(windows))))
    )
    penalties = penalty_contributions(with_required_ccn(extracts["penalties"]))
    citations = severity_contributions(with_required_ccn(extracts["health_citations"]))
    rollups = [
        roll_up_scenarios(
            penalties,
            ["ccn"],
            PENALTY_TOTALS,
            window_column,
            build_window_filters("issued_date"),
        ),
        roll_up_scenarios(
            citations,
            ["ccn"],
            SEVERITY_TOTALS,
            window_column,
            build_window_filters("survey_date"),
        ),
    ]
    features = with_severity_rate(
        join_onto_spine(spine, rollups, ["ccn", window_column])
    ).drop(BEDS)
    return features.withColumnsRenamed(
        {name: name.removesuffix("_36mo") for name in (*PENALTY_TOTALS, SEVERITY_SUM)}
    )


def features_by_snapshot(
    extracts: Mapping[str, DataFrame], snapshots: Sequence[date], window_months: int
) -> DataFrame:
    """Compute point-in-time features as of the start of each snapshot date, for the facilities listed by then.

    Each snapshot uses only rows received before it, which prevents look-ahead leakage in model training.
    """
    snapshot_column = "snapshot_date"
    received_filters = {
        day: F.col("received_at") < start_of_day(day) for day in snapshots
    }

    def build_snapshot_filters(date_column: str) -> dict[date, Column]:
        return {
            day: received_filters[day] & is_recent(date_column, day, window_months)
            for day in snapshots
        }

    listings = with_required_ccn(extracts["provider_info"]).withColumn(
        "listing", F.struct("row_no", BEDS)
    )
    first_listings = roll_up_scenarios(
        listings, ["ccn"], {"listing": F.min}, snapshot_column, received_filters
    )
    spine = parse_numbers(
        first_listings.select("ccn", snapshot_column, f"listing.{BEDS}"), [BEDS]
    )
    penalties = penalty_contributions(with_required_ccn(extracts["penalties"]))
    citations = severity_contributions(with_required_ccn(extracts["health_citations"]))
    surveys = with_health_survey_date(with_required_ccn(extracts["survey_dates"]))
    rollups = [
        roll_up_scenarios(
            penalties,
            ["ccn"],
            PENALTY_TOTALS,
            snapshot_column,
            build_snapshot_filters("issued_date"),
        ),
        roll_up_scenarios(
            citations,
            ["ccn"],
            SEVERITY_TOTALS,
            snapshot_column,
            build_snapshot_filters("survey_date"),
        ),
        roll_up_scenarios(
            surveys, ["ccn"], SURVEY_DATE_TOTALS, snapshot_column, received_filters
        ),
    ]
    features = with_recency(
        with_severity_rate(join_onto_spine(spine, rollups, ["ccn", snapshot_column])),
        F.col(snapshot_column),
    )
    return features.select(
        snapshot_column, "ccn", *PENALTY_TOTALS, SEVERITY_RATE, DAYS_SINCE_SURVEY
    )
