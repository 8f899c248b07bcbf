"""First stage of a run: reduce each extract to the per-facility summary that Gold needs.

Merging two summaries of a domain equals summarizing all their rows, so a refresh never rereads earlier deliveries.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from featuretable.functions.date_patterns import normalize_date_string
from featuretable.functions.headers import match_names
from featuretable.operators.schema import select_available
from featuretable.plans.events.citations import severity_totals
from featuretable.plans.events.incentives import first_multipliers
from featuretable.plans.events.penalties import penalty_totals
from featuretable.plans.events.surveys import latest_survey_dates
from featuretable.plans.layouts import LAYOUTS
from featuretable.plans.measures.panel import (
    MEASURE_SOURCES,
    get_latest_rows,
    union_measure_extracts,
)
from featuretable.plans.roster.cleaning import SPINE_COLUMNS, deduplicate_listings
from featuretable.plans.settings import Settings

Tables = Mapping[str, DataFrame]


def normalize_date_formats(
    extracts: Tables, settings: Settings
) -> dict[str, DataFrame]:
    """Convert date strings that match one of ``settings.date_layouts`` to a standard format."""

    def normalize_extract(name: str, extract: DataFrame) -> DataFrame:
        date_columns = match_names(extract.columns, LAYOUTS[name].date_names)
        return extract.withColumns(
            {
                column: normalize_date_string(column, settings.date_layouts)
                for column in date_columns
            }
        )

    return {
        name: normalize_extract(name, extract) if settings.date_layouts else extract
        for name, extract in extracts.items()
    }


def summarize_domains(
    extracts: Tables,
    settings: Settings,
    whole_roster: bool = False,
    by_day: bool = False,
) -> dict[str, DataFrame]:
    """Return a summary for each domain present in ``extracts``.

    The roster keeps only the columns Gold needs unless ``whole_roster`` is set. ``by_day`` aggregates penalties and
    citations per day, which is the grain at which summaries are stored and merged.
    """
    extracts = normalize_date_formats(extracts, settings)
    summaries = {}
    window = (settings.as_of, settings.window_months)
    if "provider_info" in extracts:
        listings_df = extracts["provider_info"]
        selected_df = (
            listings_df
            if whole_roster
            else select_available(
                listings_df, ["row_no", "provider_number", *SPINE_COLUMNS]
            )
        )
        summaries["roster"] = deduplicate_listings(selected_df, settings.states)
    if "penalties" in extracts:
        summaries["penalties"] = penalty_totals(extracts["penalties"], *window, by_day)
    if "survey_dates" in extracts:
        summaries["surveys"] = latest_survey_dates(extracts["survey_dates"])
    if "health_citations" in extracts:
        summaries["citations"] = severity_totals(
            extracts["health_citations"], *window, by_day
        ).drop("citation_count")
    if "vbp_performance" in extracts:
        summaries["incentives"] = first_multipliers(extracts["vbp_performance"])
    if MEASURE_SOURCES.keys() & extracts.keys():
        summaries["measures"] = get_latest_rows(union_measure_extracts(extracts))
    return summaries
