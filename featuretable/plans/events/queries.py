"""Jobs for penalties, citations, surveys and incentive payments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from featuretable.functions.dates import days_since, get_quarter_ends
from featuretable.operators.combine import join_onto_spine
from featuretable.operators.rollup import filter_lookback_window
from featuretable.plans.events.citations import (
    SEVERITY_RATE,
    SEVERITY_SUM,
    severity_totals,
    weighted_citations,
    with_severity_rate,
)
from featuretable.plans.events.history import (
    EVENT_EXTRACTS,
    EventHistory,
    monthly_timeline,
    withdraw_duplicate_events,
)
from featuretable.plans.events.incentives import first_multipliers
from featuretable.plans.events.penalties import penalty_totals, typed_penalties
from featuretable.plans.events.scenarios import features_by_snapshot, features_by_window
from featuretable.plans.events.surveys import (
    latest_survey_dates,
    survey_totals,
    with_recency,
)
from featuretable.plans.facility_key import with_ccn
from featuretable.plans.roster.cleaning import BEDS, attach_state
from featuretable.plans.roster.queries import load_facilities
from featuretable.plans.settings import RELEASE_DATE, WINDOW_MONTHS
from featuretable.runtime import materialize
from featuretable.sources.deliveries import iter_pending_deliveries
from featuretable.sources.sinks import publish
from featuretable.sources.tables import TableFolder


def recent_penalties(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RELEASE_DATE,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """List the parsed penalties in the look-back window, to trace a facility's penalty features to their source rows."""
    penalties = typed_penalties(TableFolder(spark, data_dir).extract("penalties"))
    return with_ccn(
        filter_lookback_window(penalties, "issued_date", as_of, window_months)
    ).select(
        "row_no",
        "ccn",
        "issued_date",
        "fine_amount",
        "is_denial",
        days_since("issued_date", as_of).alias("days_ago"),
    )


def penalty_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Count recent penalties per ``ccn``, sum the fines, flag any payment denial, and publish the result as CSV."""
    rollup = materialize(
        penalty_totals(
            TableFolder(spark, data_dir).extract("penalties"), as_of, window_months
        )
    )
    publish({"clean_penalties_36mo": rollup}, output_dir)
    return rollup


def recent_weighted_citations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RELEASE_DATE,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """List the citations in the look-back window with their severity grade, severity weight and facility state."""
    tables = TableFolder(spark, data_dir)
    citations = weighted_citations(tables.extract("health_citations"))
    recent = filter_lookback_window(citations, "survey_date", as_of, window_months)
    return attach_state(with_ccn(recent), load_facilities(tables, ["state"])).select(
        "row_no", "ccn", "state", "survey_date", "severity_letter", "severity_weight"
    )


def severity_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Sum recent citation weights per ``ccn``, publish the sums as CSV, and return them with the rate per 100 beds."""
    tables = TableFolder(spark, data_dir)
    totals = severity_totals(tables.extract("health_citations"), as_of, window_months)
    rates = with_severity_rate(
        join_onto_spine(totals, [load_facilities(tables, [BEDS])], ["ccn"])
    )
    rates = materialize(rates.select("ccn", SEVERITY_SUM, SEVERITY_RATE))
    publish({"clean_health_citations_36mo": rates.drop(SEVERITY_RATE)}, output_dir)
    return rates


def survey_recency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Compute the latest health survey date and the days since it per ``ccn``, and publish the result as CSV."""
    recency = materialize(
        with_recency(
            latest_survey_dates(TableFolder(spark, data_dir).extract("survey_dates")),
            as_of,
        )
    )
    publish({"clean_survey_dates": recency}, output_dir)
    return recency


def survey_summary_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum deficiencies, complaints and revisits per ``ccn`` across all inspections, and publish the result as CSV."""
    totals = materialize(
        survey_totals(TableFolder(spark, data_dir).extract("survey_summary"))
    )
    publish({"clean_survey_summary": totals}, output_dir)
    return totals


def incentive_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the value-based payment results to one multiplier per ``ccn``, and publish the lookup as CSV."""
    multipliers = materialize(
        first_multipliers(TableFolder(spark, data_dir).extract("vbp_performance"))
    )
    publish({"clean_vbp": multipliers.drop("row_no")}, output_dir)
    return multipliers


def lookback_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RELEASE_DATE,
    windows: Sequence[int] = (6, 12, 24, 36, 60),
) -> DataFrame:
    """Compute the penalty and severity features for several look-back windows, to help choose a window length."""
    extracts = TableFolder(spark, data_dir).extracts(
        ["provider_info", "penalties", "health_citations"]
    )
    return features_by_window(extracts, as_of, windows)


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RELEASE_DATE,
    quarters: int = 8,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Backfill point-in-time penalty, severity and recency features for each past quarter end."""
    extracts = TableFolder(spark, data_dir).extracts(
        ["provider_info", "penalties", "health_citations", "survey_dates"]
    )
    return features_by_snapshot(
        extracts, get_quarter_ends(as_of, quarters), window_months
    )


def _sync_event_history(tables: TableFolder, output_dir: str | None) -> EventHistory:
    history = EventHistory(tables.spark, output_dir)
    for delivery, extracts in iter_pending_deliveries(
        history.store, tables, EVENT_EXTRACTS
    ):
        history.add(delivery, extracts)
    return history


def event_history_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
    window_months: int = 12,
) -> DataFrame:
    """Ingest newly landed penalties and citations into the event history, and return a monthly timeline per ``ccn``."""
    return monthly_timeline(
        _sync_event_history(TableFolder(spark, data_dir), output_dir).window(
            as_of, window_months
        )
    )


def event_history_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
    window_months: int = 12,
) -> DataFrame:
    """Maintain a deduplicated history of penalties and citations, and return a monthly timeline per ``ccn``.

    Whenever new part files have landed, the extracts are scanned for duplicates, and any still active are withdrawn.
    """
    tables = TableFolder(spark, data_dir)
    history = _sync_event_history(tables, output_dir)
    withdraw_duplicate_events(history, tables.extracts(EVENT_EXTRACTS))
    return monthly_timeline(history.window(as_of, window_months))
