"""Jobs that build Gold from the Parquet tables."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from featuretable.plans.events.history import EVENT_EXTRACTS, withdraw_duplicate_events
from featuretable.plans.gold.corrections import (
    apply_corrections,
    get_event_history,
    refresh_correctable,
)
from featuretable.plans.gold.features import (
    BENCHMARKS_EXTRACT,
    assemble_extracts,
    build_gold,
)
from featuretable.plans.gold.frozen import (
    apply_preprocessing,
    fit_and_store_preprocessing,
)
from featuretable.plans.gold.refresh import advance_gold, publish_changes, refresh_gold
from featuretable.plans.gold.run import GOLD, publish_gold
from featuretable.plans.gold.trace import trace_rows
from featuretable.plans.layouts import GOLD_EXTRACTS, LAYOUTS
from featuretable.plans.settings import RELEASE_DATE, Settings
from featuretable.runtime import map_concurrently
from featuretable.sources.deliveries import iter_pending_deliveries, is_received_between
from featuretable.sources.filesystem import join_path
from featuretable.sources.sinks import publish, write_parquet
from featuretable.sources.tables import TableFolder
from featuretable.sources.versions import VersionedFolder

# Start date of the release's last quarterly delivery.
LAST_DELIVERY_DATE = date(2025, 7, 1)


def load_settings(tables: TableFolder, as_of: date = RELEASE_DATE) -> Settings:
    """Return the default settings, with valid states and measure directions loaded from the lookup tables."""
    return Settings(
        as_of, lower_is_better=tables.measures("lower_is_better"), states=tables.states
    )


def assemble_features(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Join the raw features of all domains to each facility, before imputation, rare-level pooling or encoding."""
    tables = TableFolder(spark, data_dir)
    return assemble_extracts(
        tables.extracts(GOLD_EXTRACTS), load_settings(tables, as_of)
    )


def gold_features(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Build Gold for use in the same application, without publishing any table."""
    tables = TableFolder(spark, data_dir)
    return build_gold(tables.extracts(GOLD_EXTRACTS), load_settings(tables, as_of))


def run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Publish Gold and its domain tables, then read the files back and report row and key counts per output."""
    tables = TableFolder(spark, data_dir)
    return publish_gold(
        spark, tables.extracts(LAYOUTS), output_dir, load_settings(tables, as_of)
    ).inventory()


def trace_source_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Publish row-level lineage: whether Gold uses each source row, or its exclusion reason and any superseding row."""
    tables = TableFolder(spark, data_dir)
    trace_df = trace_rows(tables.extracts(GOLD_EXTRACTS), load_settings(tables, as_of))
    return spark.read.parquet(
        join_path(publish({"trace": trace_df}, output_dir, write_parquet), "trace")
    )


def _apply_pending_deliveries(
    store: VersionedFolder,
    tables: TableFolder,
    settings: Settings,
    delivery_dates: Sequence[date] = (),
    received_before: date | None = None,
    refresh: Callable[..., None] = refresh_gold,
) -> None:
    incremental_names = [name for name in GOLD_EXTRACTS if name != BENCHMARKS_EXTRACT]
    for delivery, extracts in iter_pending_deliveries(
        store, tables, incremental_names, delivery_dates
    ):
        filtered_extracts = {
            name: df.filter(is_received_between(None, received_before))
            for name, df in extracts.items()
        }
        refresh(
            store,
            delivery,
            filtered_extracts | tables.extracts([BENCHMARKS_EXTRACT]),
            settings,
        )


def gold_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
    delivery_dates: Sequence[date] = (LAST_DELIVERY_DATE,),
) -> DataFrame:
    """Incrementally refresh a stored Gold table with the part files added since its last refresh, and return it.

    New rows are ingested one period at a time, using the delivery dates as period boundaries.
    """
    tables = TableFolder(spark, data_dir)
    store = VersionedFolder(spark, output_dir)
    _apply_pending_deliveries(
        store, tables, load_settings(tables, as_of), delivery_dates
    )
    return store.read(GOLD)


def gold_table_advance_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
    later_dates: Sequence[date] = (date(2025, 12, 31), date(2026, 3, 31)),
) -> DataFrame:
    """Store Gold as of one date, then advance it to each later date, expiring old events without rereading extracts."""
    tables = TableFolder(spark, data_dir)
    store = VersionedFolder(spark, output_dir)
    settings = load_settings(tables, as_of)
    _apply_pending_deliveries(store, tables, settings)
    for later_date in later_dates:
        advance_gold(store, replace(settings, as_of=later_date))
    return store.read(GOLD)


def gold_table_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Maintain a stored Gold table with deduplicated penalties and citations, and return it.

    New part files are ingested as is. Duplicates are then withdrawn, and only the affected months are reaggregated.
    """
    tables = TableFolder(spark, data_dir)
    store = VersionedFolder(spark, output_dir)
    settings = load_settings(tables, as_of)
    _apply_pending_deliveries(store, tables, settings, refresh=refresh_correctable)
    withdraw_duplicate_events(get_event_history(store), tables.extracts(EVENT_EXTRACTS))
    apply_corrections(store, settings)
    advance_gold(store, settings)
    return store.read(GOLD)


def gold_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
    delivery_date: date = LAST_DELIVERY_DATE,
) -> DataFrame:
    """Store Gold without and with the rows received on or after ``delivery_date``, and publish the cell-level diff.

    Each side has its own store, named after its cutoff, so a later call refreshes both with any new part files.
    """
    tables = TableFolder(spark, data_dir)
    root = VersionedFolder(spark, output_dir).root
    settings = load_settings(tables, as_of)

    def refresh_store(cutoff: date | None) -> str:
        store = VersionedFolder(
            spark, join_path(root, f"before_{cutoff:%Y-%m-%d}" if cutoff else "all")
        )
        _apply_pending_deliveries(store, tables, settings, received_before=cutoff)
        advance_gold(store, settings)
        return store.current()

    old_version, new_version = map_concurrently(
        spark, refresh_store, [delivery_date, None]
    ).values()
    return spark.read.parquet(
        publish_changes(spark, old_version, new_version, join_path(root, "changes"))
    )


def apply_stored_preparation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
    training_end: date = LAST_DELIVERY_DATE,
) -> DataFrame:
    """Preprocess all facilities with stored medians, levels and frequencies, keeping features consistent across runs.

    If ``output_dir`` has no stored parameters, they are first fitted on the rows received before ``training_end``.
    """
    tables = TableFolder(spark, data_dir)
    store = VersionedFolder(spark, output_dir)
    extracts = tables.extracts(GOLD_EXTRACTS)
    settings = load_settings(tables, as_of)
    if store.current() is None:
        is_training_row = is_received_between(None, training_end)
        training_extracts = {
            name: df if name == BENCHMARKS_EXTRACT else df.filter(is_training_row)
            for name, df in extracts.items()
        }
        fit_and_store_preprocessing(
            store, assemble_extracts(training_extracts, settings), settings
        )
    return apply_preprocessing(store, assemble_extracts(extracts, settings), settings)
