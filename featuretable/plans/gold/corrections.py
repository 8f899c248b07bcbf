"""Restate and withdraw penalties and citations in a stored Gold table.

The summaries do not support retraction: a denial flag cannot be unset, and subtracting a large fine would leave
floating-point error. A correctable store therefore also keeps an event history. Deliveries are still merged into the
summaries incrementally. A correction re-aggregates only the affected months, without rereading any extract.

Each Gold version records the history position it reflects and reads the history at that position. A delivery that is
interrupted between the history write and the Gold write is therefore neither lost nor double-counted.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretable.functions.dates import UNDATED, make_recent_month_filter
from featuretable.operators.rollup import roll_up_events, filter_lookback_window
from featuretable.plans.events.citations import SEVERITY_SUM, SEVERITY_TOTALS
from featuretable.plans.events.history import (
    EVENT_EXTRACTS,
    EventHistory,
    HistoryPosition,
    typed_events,
)
from featuretable.plans.events.penalties import (
    PENALTY_CONTRIBUTION_EXPRS,
    PENALTY_TOTALS,
)
from featuretable.plans.gold.refresh import (
    Revision,
    validate_refresh,
    history_position,
    refresh_gold,
)
from featuretable.plans.gold.run import Rejections, read_extracts
from featuretable.plans.gold.summaries import Tables, normalize_date_formats
from featuretable.plans.settings import Settings
from featuretable.runtime import collect_lookup
from featuretable.sources.csv_damage import reporting_damage
from featuretable.sources.filesystem import join_path
from featuretable.sources.versions import VersionedFolder

# Event kind -> (domain, per-event contribution expressions, aggregations).
_DOMAINS = {
    "penalty": ("penalties", PENALTY_CONTRIBUTION_EXPRS, PENALTY_TOTALS),
    "citation": ("citations", (f"severity_weight AS {SEVERITY_SUM}",), SEVERITY_TOTALS),
}

# Upper bound on the number of distinct months, given four-digit years.
_CALENDAR_MONTHS = 12 * 10_000 + 1

# The summaries store undated events under ``date.max``, so these two months are always re-aggregated together.
_SENTINEL_MONTHS = {UNDATED, f"{date.max:%Y-%m}"}


def get_event_history(store: VersionedFolder) -> EventHistory:
    """Return a correctable store's event history. Restate or withdraw events, then call :func:`apply_corrections`."""
    return EventHistory(store.spark, join_path(store.root, "_history"))


def _get_applied_position(store: VersionedFolder) -> HistoryPosition:
    if (position := history_position(store)) is None:
        raise ValueError(
            f"{store.root} keeps no event history; a store must be correctable from its first delivery."
        )
    return position


def refresh_correctable(
    store: VersionedFolder,
    delivery: str,
    extracts: Tables,
    settings: Settings,
    rejected: Rejections | None = None,
) -> None:
    """Run :func:`refresh_gold` and store the delivered events, so those with a ``row_no`` can be corrected later.

    An interrupted refresh must be retried before ingesting another delivery that contains events.
    """
    if store.includes(delivery):
        return
    validate_refresh(store, extracts, settings)
    history = get_event_history(store)
    position = _get_applied_position(store) if store.current() else HistoryPosition()
    if EVENT_EXTRACTS.keys() & extracts.keys():
        if history.position().events != position.events and not history.store.includes(
            delivery
        ):
            raise ValueError(
                f"The last refresh of {store.root} was stopped; repeat it before taking in {delivery}."
            )
        history.add(delivery, normalize_date_formats(extracts, settings))
        position = position._replace(events=history.position().events)
    refresh_gold(
        store,
        delivery,
        history.uncorrected(extracts, position),
        settings,
        rejected,
        Revision(position),
    )


def _compute_daily_totals(
    events: DataFrame, kind: str, months: set[str], settings: Settings
) -> DataFrame:
    _, input_exprs, aggregations = _DOMAINS[kind]
    filtered = events.filter(
        (F.col("kind") == kind) & F.col("event_month").isin(months)
    )
    recent = filter_lookback_window(
        filtered, "event_date", settings.as_of, settings.window_months
    )
    return roll_up_events(
        recent.selectExpr("ccn", "event_date", *input_exprs),
        ["ccn"],
        aggregations,
        "event_date",
        by_day=True,
    )


def _build_revision(
    history: EventHistory,
    old: HistoryPosition,
    new: HistoryPosition,
    settings: Settings,
) -> Revision:
    """Re-aggregate the months in the look-back window that changed between the two positions."""
    in_window = make_recent_month_filter(settings.as_of, settings.window_months)
    months = {}
    totals = {}
    changed = collect_lookup(
        history.corrected_months(old, new, in_window),
        "months",
        len(_DOMAINS) * _CALENDAR_MONTHS,
    )
    for kind, (domain, _, _) in _DOMAINS.items():
        if stale_months := {
            row.event_month
            for row in changed
            if row.kind == kind and in_window(row.event_month)
        }:
            if stale_months & _SENTINEL_MONTHS:
                stale_months |= _SENTINEL_MONTHS
            months[domain] = stale_months
            totals[domain] = _compute_daily_totals(
                history.events_at(new, stale_months.__contains__),
                kind,
                stale_months,
                settings,
            )
    return Revision(new, months, totals)


def apply_corrections(store: VersionedFolder, settings: Settings) -> None:
    """Publish a new Gold version with the pending corrections applied. No-op if there are none.

    A facility whose events are all withdrawn is treated as if it never had any. Earlier versions are not modified, so
    diffing two versions shows what a correction changed.
    """
    history = get_event_history(store)
    old = _get_applied_position(store)
    new = old._replace(corrections=history.position().corrections)
    if new != old:
        revision = _build_revision(history, old, new, settings)
        refresh_gold(
            store,
            f"_corrections_up_to_{new.corrections}",
            {},
            settings,
            revision=revision,
        )


def correct_from_files(
    store: VersionedFolder,
    correction: str,
    input_dir: str,
    settings: Settings,
    withdraw: bool = False,
    **read_options,
) -> None:
    """Restate or ``withdraw`` the events matching the CSV extracts in ``input_dir`` on ``row_no``, and update Gold.

    Idempotent per correction name. Extra keyword arguments are passed to :func:`read_extracts`.
    """
    _get_applied_position(store)
    validate_refresh(store, {}, settings)
    with reporting_damage():
        extracts = normalize_date_formats(
            read_extracts(store.spark, input_dir, **read_options), settings
        )
        if not extracts or extracts.keys() - EVENT_EXTRACTS.keys():
            raise ValueError(
                f"A correction consists of {' or '.join(EVENT_EXTRACTS)}, but found {sorted(extracts)}."
            )
        if withdraw:
            get_event_history(store).withdraw(correction, typed_events(extracts))
        else:
            get_event_history(store).restate(correction, extracts)
    apply_corrections(store, settings)
