"""Incremental refresh of a stored Gold table for new deliveries and later as-of dates.

The store holds the domain summaries alongside Gold. Each delivery is summarized separately and merged into them, so
cost scales with the delivery size and the number of facilities, not the history. Gold is then recomputed, because one
new row can change a median or a frequency for every facility. Advancing the as-of date rewrites only Gold.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuretable.operators.changes import diff_cells
from featuretable.operators.combine import fingerprint_tables, create_values_df
from featuretable.operators.schema import columns_of_type
from featuretable.plans.events.history import EVENT_EXTRACTS, HistoryPosition
from featuretable.plans.gold.features import (
    BENCHMARKS_EXTRACT,
    assemble_features,
    complete,
    domain_features,
    require_roster,
)
from featuretable.plans.gold.run import (
    GOLD,
    REJECTED,
    Rejections,
    find_damaged_extracts,
    read_extracts,
    build_rejected_files_df,
)
from featuretable.plans.gold.state import DOMAINS, SCORES, GoldState, MonthsByDomain
from featuretable.plans.gold.summaries import Tables, summarize_domains
from featuretable.plans.measures.panel import MEASURE_SOURCES
from featuretable.plans.settings import Settings
from featuretable.sources.csv_damage import reporting_damage
from featuretable.sources.csv_files import ROW_ORDER_COLUMN
from featuretable.sources.filesystem import join_path, read_text, write_text
from featuretable.sources.sinks import publish, write_parquet
from featuretable.sources.versions import VersionedFolder

_SUMMARY_SETTINGS_FILE = "summary_settings.json"

# The extracts that the quality scores depend on.
_SCORE_INPUTS = {"provider_info", BENCHMARKS_EXTRACT, *MEASURE_SOURCES}


@dataclass(frozen=True)
class Revision:
    """The event history position of a Gold version, with the months to overwrite and their recomputed totals."""

    position: HistoryPosition
    months: MonthsByDomain = field(default_factory=dict)
    totals: Tables = field(default_factory=dict)


def _summary_settings(spark: SparkSession, settings: Settings) -> dict:
    """Return the settings that stored summaries and scores depend on."""
    negated = settings.lower_is_better
    return {
        "as_of": str(settings.as_of),
        "window_months": settings.window_months,
        "states": sorted(settings.states),
        "directions": fingerprint_tables(
            negated
            if isinstance(negated, DataFrame)
            else create_values_df(spark, "id", set(negated))
        ),
    }


def _read_summary_settings(store: VersionedFolder) -> dict:
    version = store.current()
    return (
        json.loads(read_text(store.spark, join_path(version, _SUMMARY_SETTINGS_FILE)))
        if version
        else {}
    )


def history_position(store: VersionedFolder) -> HistoryPosition | None:
    """Return the event history position that the stored Gold table reflects, or None if it has no history."""
    position = _read_summary_settings(store).get("history")
    return HistoryPosition(*position) if position else None


def validate_refresh(
    store: VersionedFolder, extracts: Tables, settings: Settings
) -> None:
    """Raise before anything is written if the store cannot ingest these extracts with these settings."""
    if stored_settings := _read_summary_settings(store):
        _validate_summary_settings(stored_settings, settings, store.root)
    else:
        require_roster(extracts)


def _validate_summary_settings(
    stored_settings: Mapping, settings: Settings, root: str
) -> None:
    if str(settings.as_of) < stored_settings["as_of"]:
        raise ValueError(
            f"{root} is as of {stored_settings['as_of']} and cannot go back; use a new folder."
        )
    if stored_settings["window_months"] != settings.window_months or stored_settings[
        "states"
    ] != sorted(settings.states):
        raise ValueError(
            f"{root} was built with another window or state list; use a new folder."
        )


def _offset_row_order(extract: DataFrame, previous_version: int) -> DataFrame:
    """Prefix a file-position sort key with the version number, so these rows sort after all earlier deliveries."""
    if ROW_ORDER_COLUMN not in columns_of_type(extract, StructType):
        return extract
    return extract.withColumn(
        ROW_ORDER_COLUMN,
        F.struct(F.lit(previous_version).alias("delivery"), f"{ROW_ORDER_COLUMN}.*"),
    )


def _quality_scores(state: GoldState, settings: Settings) -> DataFrame | None:
    inputs = state.read(["roster", "measures", BENCHMARKS_EXTRACT])
    return domain_features(inputs, inputs.get(BENCHMARKS_EXTRACT), settings).get(
        "measures"
    )


def refresh_gold(
    store: VersionedFolder,
    delivery: str,
    extracts: Tables,
    settings: Settings,
    rejected: Rejections | None = None,
    revision: Revision | None = None,
) -> None:
    """Merge a delivery of new rows into the store's ``gold`` table, skipping it if its name was already ingested.

    The first delivery must include a roster; later ones may include any extracts. Delivered benchmarks replace the
    stored ones. The as-of date may only move forward. Summaries and Gold are published atomically, so a failed refresh
    changes nothing and is safe to retry.

    The ``rejected`` files are listed alongside Gold. If any of them is a benchmark file, the stored benchmarks are
    kept, since the remaining files would replace them with an incomplete set.

    A store with an event history accepts events only with a ``revision``, which keeps Gold and the history in sync.
    """
    if store.includes(delivery):
        return
    if rejected and rejected.get(BENCHMARKS_EXTRACT):
        extracts = {
            name: extract
            for name, extract in extracts.items()
            if name != BENCHMARKS_EXTRACT
        }
    validate_refresh(store, extracts, settings)
    metadata = _summary_settings(store.spark, settings)
    previous_metadata = _read_summary_settings(store)
    metadata["history"] = (
        revision.position if revision else previous_metadata.get("history")
    )
    if metadata["history"] and not revision and EVENT_EXTRACTS.keys() & extracts.keys():
        raise ValueError(
            f"{store.root} keeps an event history, so it must be refreshed as a correctable store."
        )
    months, totals = (revision.months, revision.totals) if revision else ({}, {})
    scores_are_stale = _SCORE_INPUTS & extracts.keys() or metadata[
        "directions"
    ] != previous_metadata.get("directions")

    previous_version = store.current_number()
    ordered_extracts = {
        name: _offset_row_order(extract, previous_version)
        for name, extract in extracts.items()
    }
    with store.publish(delivery) as version:
        write_text(
            store.spark,
            join_path(version, _SUMMARY_SETTINGS_FILE),
            json.dumps(metadata),
        )
        state = GoldState(store, version, settings)
        state.take_in(
            summarize_domains(ordered_extracts, settings, by_day=True) | totals,
            extracts.get(BENCHMARKS_EXTRACT),
            months,
        )
        state.put(
            SCORES, _quality_scores(state, settings) if scores_are_stale else None
        )
        summaries = state.read(
            [SCORES if domain == "measures" else domain for domain in DOMAINS]
        )
        gold = complete(
            assemble_features(domain_features(summaries, None, settings)), settings
        )
        write_parquet(gold, join_path(version, GOLD))
        if rejected is not None:
            write_parquet(
                build_rejected_files_df(store.spark, rejected),
                join_path(version, REJECTED),
            )


def refresh_from_files(
    store: VersionedFolder,
    delivery: str,
    input_dir: str,
    settings: Settings,
    reject_damaged: bool = False,
    refresh: Callable[..., None] = refresh_gold,
    **reading,
) -> None:
    """Call ``refresh`` with the CSV extracts in ``input_dir``. Keyword arguments are passed to :func:`read_extracts`.

    A malformed file raises ``MalformedFileError``. With ``reject_damaged``, the whole file is skipped instead and
    listed in the new version's ``rejected_files``. Ingest resent files as a separate delivery.
    """
    if store.includes(delivery):
        return
    file_options = (reading.get("file_names"), reading.get("single_line", ()))
    rejected = (
        find_damaged_extracts(store.spark, input_dir, *file_options)
        if reject_damaged
        else None
    )
    with reporting_damage():
        extracts = read_extracts(store.spark, input_dir, rejected=rejected, **reading)
        refresh(store, delivery, extracts, settings, rejected)


def advance_gold(store: VersionedFolder, settings: Settings) -> None:
    """Advance the stored Gold table to ``settings.as_of`` without reading any extract. This is idempotent."""
    if _read_summary_settings(store).get("as_of") != str(settings.as_of):
        refresh_gold(store, f"as_of_{settings.as_of}", {}, settings)


def publish_changes(
    spark: SparkSession,
    old_version: str,
    new_version: str,
    output_dir: str | None = None,
) -> str:
    """Publish the cell-level diff between the Gold tables of any two version folders, and return its path."""
    old_df, new_df = (
        spark.read.parquet(join_path(version, GOLD))
        for version in (old_version, new_version)
    )
    return join_path(
        publish(
            {"cells": diff_cells(old_df, new_df, "ccn")}, output_dir, write_parquet
        ),
        "cells",
    )
