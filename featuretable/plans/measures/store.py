"""A persisted table of the latest measure values, updated incrementally with each delivery.

Values are stored without sign adjustment, so that changes to the measure dictionary apply to both old and new rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.operators.dedupe import keep_last
from featuretable.plans.measures.panel import LATEST_ORDER, SERIES_KEY, get_latest_rows
from featuretable.sources.filesystem import join_path
from featuretable.sources.segments import SegmentedTable
from featuretable.sources.versions import VersionedFolder

LATEST_SCHEMA = "ccn string, measure_id string, value double, period_end timestamp_ntz, source string, row_no long, rows_seen long"
CHANGES_SCHEMA = (
    "delivery int, ccn string, measure_id string, change string, old_value double, new_value double, "
    "old_period_end timestamp_ntz, new_period_end timestamp_ntz, source string, row_no long"
)


def _merge_latest_rows(summaries: DataFrame) -> DataFrame:
    return keep_last(summaries, SERIES_KEY, LATEST_ORDER, rows_seen=F.sum("rows_seen"))


def open_latest_store(spark: SparkSession, root: str | None = None) -> SegmentedTable:
    """Open the latest-values table under ``root``."""
    return SegmentedTable(
        VersionedFolder(spark, root), LATEST_SCHEMA, SERIES_KEY, _merge_latest_rows
    )


def summarize_delivery(df: DataFrame) -> DataFrame:
    """Return a delivery's latest row per facility and measure, with the group's row count in ``rows_seen``."""
    return get_latest_rows(df, rows_seen=F.count("*"))


def upsert_delivery(
    table: SegmentedTable, delivery_name: str, summary_df: DataFrame
) -> None:
    """Upsert a delivery's summary into the table. Does nothing if a delivery with that name was already merged.

    An incoming row replaces the stored row only if it is more recent, so deliveries may arrive out of order. Only the
    summary is written, and earlier deliveries are not reread.
    """
    table.add(summary_df, delivery_name)


def _describe_changes(changes_df: DataFrame, delivery_number: int) -> DataFrame:
    change_type_sql = "CASE WHEN old IS NULL THEN 'new' WHEN old.period_end <=> new.period_end THEN 'restated' ELSE 'newer' END"
    changed_df = changes_df.filter(
        "old IS NULL OR NOT (old.value <=> new.value AND old.period_end <=> new.period_end)"
    )
    old_new_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in ("value", "period_end")
        for side in ("old", "new")
    )
    return changed_df.selectExpr(
        f"{delivery_number} AS delivery",
        *SERIES_KEY,
        f"{change_type_sql} AS change",
        *old_new_exprs,
        "new.source",
        "new.row_no",
    )


def update_change_log(latest_table: SegmentedTable) -> DataFrame:
    """Update and return the persisted change log of the latest values, with each ``delivery`` numbered from 1.

    ``change`` is ``new`` for a facility's first value of a measure, ``newer`` for a later period, and ``restated`` for
    a different value in the same period. Late-arriving and duplicate rows produce no changes. Each delivery is logged
    exactly once by diffing its version against the previous one, so call this before those versions expire.
    """
    spark = latest_table.store.spark
    versions = [None, *latest_table.store.versions()]
    change_log = SegmentedTable(
        VersionedFolder(spark, join_path(latest_table.store.root, "_changes")),
        CHANGES_SCHEMA,
    )
    for delivery_number in range(len(change_log.store.versions()) + 1, len(versions)):
        change_log.add(
            _describe_changes(
                latest_table.changes(
                    versions[delivery_number - 1], versions[delivery_number]
                ),
                delivery_number,
            )
        )
    return change_log.read()
