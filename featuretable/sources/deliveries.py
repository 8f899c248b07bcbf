"""Incremental, exactly-once ingestion of part files from append-only tables.

A ledger table stored alongside the data tracks every part file seen so far. Each call records the new files as one
batch, called a *landing*, before any of their rows are merged, and the next call first resumes an interrupted landing.
``received_at`` is only used to split a landing into deliveries, so late-arriving rows are ingested however old their
timestamps are.
"""

import json
from collections.abc import Collection, Iterable, Iterator
from datetime import date
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.dates import start_of_day
from featuretable.operators.combine import union_all
from featuretable.sources.filesystem import join_path, read_text, write_text
from featuretable.sources.segments import SegmentedTable
from featuretable.sources.tables import TableFolder
from featuretable.sources.versions import VersionedFolder

Delivery = tuple[str, dict[str, DataFrame]]

# Only one landing's part files are collected to the driver at a time. A larger backlog is split into several landings.
PARTS_PER_LANDING = 100_000

_LANDING_FILE = "landing.json"
_LEDGER_SCHEMA = "part string, bytes long, landing long"


def is_received_between(start: date | None, end: date | None) -> Column:
    """Return whether ``received_at`` is in the date range ``[start, end)``. A null timestamp counts as the latest."""
    received_at = F.col("received_at")
    on_or_after_start = received_at >= start_of_day(start) if start else F.lit(True)
    return (
        on_or_after_start & (received_at < start_of_day(end))
        if end
        else on_or_after_start | received_at.isNull()
    )


def _read_last_landing(ledger: SegmentedTable) -> dict | None:
    version_path = ledger.store.current()
    return (
        json.loads(
            read_text(ledger.store.spark, join_path(version_path, _LANDING_FILE))
        )
        if version_path
        else None
    )


def _find_new_part_files(
    ledger: SegmentedTable, tables: TableFolder, names: Iterable[str]
) -> pa.Table:
    """Return the next batch of ``part`` files that are not yet in the ledger, with their size in ``bytes``."""
    seen_df = ledger.scan().selectExpr("part", "bytes AS seen_bytes")
    new_or_changed_df = (
        union_all(map(tables.parts, names))
        .join(seen_df, "part", "left")
        .filter("NOT bytes <=> seen_bytes")
    )
    parts = (
        new_or_changed_df.orderBy(F.desc_nulls_last("seen_bytes"), "part")
        .limit(PARTS_PER_LANDING)
        .toArrow()
    )
    if len(parts) and parts["seen_bytes"][0].is_valid:
        raise ValueError(
            f"{parts['part'][0]} has changed since it was taken in; deliver new rows as new parts."
        )
    return parts.select(["part", "bytes"])


def _record_landing(ledger: SegmentedTable, landing: dict, parts: pa.Table) -> None:
    spark = ledger.store.spark
    entries_df = spark.createDataFrame(parts).withColumn(
        "landing", F.lit(landing["number"]).cast("long")
    )
    with ledger.store.publish() as version_path:
        ledger.stage(version_path, entries_df.coalesce(1))
        write_text(spark, join_path(version_path, _LANDING_FILE), json.dumps(landing))


def _get_pending_period_filters(
    landing: dict, store: VersionedFolder
) -> dict[str, Column]:
    """Return a row filter, keyed by delivery name, for each of the landing's deliveries not yet in the store."""
    periods = pairwise([None, *map(date.fromisoformat, landing["cut_days"]), None])
    periods_by_delivery = {
        f"landing_{landing['number']}_from_{start or 'start'}": (start, end)
        for start, end in periods
    }
    return {
        delivery: is_received_between(*period)
        for delivery, period in periods_by_delivery.items()
        if not store.includes(delivery)
    }


def iter_pending_deliveries(
    store: VersionedFolder,
    tables: TableFolder,
    names: Collection[str],
    cut_days: Iterable[date] = (),
) -> Iterator[Delivery]:
    """Yield the name and extracts of each delivery that the store has not yet ingested, oldest first.

    The caller must publish each delivery under its name before requesting the next. Deliveries are split at the start
    of each day in ``cut_days``. Ingested part files may be deleted, but a change in their size raises an error.
    """

    def iter_deliveries(
        period_filters: dict[str, Column], landing_parts: pa.Table
    ) -> Iterator[Delivery]:
        paths = landing_parts["part"].to_pylist()
        paths_by_table = {
            name: [path for path in paths if path.split("/")[0] == f"{name}.parquet"]
            for name in names
        }
        for delivery, period_filter in period_filters.items():
            yield delivery, {
                name: tables.extract(name, paths_by_table[name]).filter(period_filter)
                for name in names
            }

    ledger = SegmentedTable(
        VersionedFolder(store.spark, join_path(store.root, "_landings")), _LEDGER_SCHEMA
    )
    landing = _read_last_landing(ledger)
    cutoff_dates = sorted({f"{day:%Y-%m-%d}" for day in cut_days})
    if landing and (pending_filters := _get_pending_period_filters(landing, store)):
        yield from iter_deliveries(
            pending_filters,
            ledger.scan().filter(F.col("landing") == landing["number"]).toArrow(),
        )

    while len(new_parts := _find_new_part_files(ledger, tables, names)) or not landing:
        landing = {
            "number": landing["number"] + 1 if landing else 1,
            "cut_days": cutoff_dates,
        }
        _record_landing(ledger, landing, new_parts)
        yield from iter_deliveries(
            _get_pending_period_filters(landing, store), new_parts
        )
        if len(new_parts) < PARTS_PER_LANDING:
            return
