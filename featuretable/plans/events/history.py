"""A typed history table of all penalties and citations that supports reading any look-back window.

The extracts store dates as strings in several formats, so even a short window must parse every row. The history parses
each event once, at ingestion, and partitions by month. A window query then scans only its own months and the undated
partition, so its cost does not depend on the length of the history.

A fine may be reduced on appeal, and a citation withdrawn. These corrections are stored in a separate table and merged
on read, so they never rewrite a partition and can arrive before or after the events they apply to.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.functions.dates import month_of, make_recent_month_filter
from featuretable.functions.expressions import column
from featuretable.operators.combine import union_with_source, union_all
from featuretable.operators.dedupe import keep_last
from featuretable.operators.rollup import filter_lookback_window
from featuretable.operators.schema import select_available
from featuretable.plans.events.citations import weighted_citations
from featuretable.plans.events.penalties import DENIAL_FLAG, typed_penalties
from featuretable.plans.facility_key import with_ccn
from featuretable.runtime import broadcast_if_small, materialize, materialize_table
from featuretable.sources.csv_files import drop_file_order
from featuretable.sources.filesystem import join_path
from featuretable.sources.segments import PartitionFilter, SegmentedTable
from featuretable.sources.versions import VersionedFolder

# Extract name -> (event kind, parsing function, event date column).
EVENT_EXTRACTS = {
    "penalties": ("penalty", typed_penalties, "issued_date"),
    "health_citations": ("citation", weighted_citations, "survey_date"),
}

# Free-text columns are not stored; look them up in the extracts by ``kind`` and ``row_no``.
EVENT_COLUMNS = {
    "kind": "string",
    "row_no": "bigint",
    "ccn": "string",
    "event_date": "timestamp_ntz",
    "penalty_type": "string",
    "fine_amount": "double",
    "is_denial": "int",
    "deficiency_tag": "string",
    "severity_letter": "string",
    "severity_weight": "double",
    "received_at": "timestamp_ntz",
    "event_month": "string",
}
EVENT_KEY = ["kind", "row_no"]

_EVENT_SCHEMA = ", ".join(map(" ".join, EVENT_COLUMNS.items()))


class HistoryPosition(NamedTuple):
    """The events and corrections table versions that identify a history snapshot. 0 means no version exists yet."""

    events: int = 0
    corrections: int = 0


def typed_events(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given event extracts and cast them to ``EVENT_COLUMNS``, keeping rows with a null key or date."""
    dfs_by_kind = {
        kind: parse_fn(with_ccn(drop_file_order(extracts[name]))).withColumn(
            "event_date", F.col(date_column)
        )
        for name, (kind, parse_fn, date_column) in EVENT_EXTRACTS.items()
        if name in extracts
    }
    events = union_with_source(
        {kind: select_available(df, EVENT_COLUMNS) for kind, df in dfs_by_kind.items()},
        "kind",
    )
    exprs = {name: F.col(name) for name in events.columns} | {
        "event_month": month_of("event_date")
    }
    return events.select(
        [
            exprs.get(name, F.lit(None)).try_cast(dtype).alias(name)
            for name, dtype in EVENT_COLUMNS.items()
        ]
    )


def find_duplicate_events(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``kind`` and ``row_no`` of each duplicate row, with its first occurrence as ``original_row_no``.

    Rows are compared by content hash to avoid shuffling long text columns.
    """

    def hash_rows(df: DataFrame) -> DataFrame:
        payload = F.struct(
            *(
                column(name)
                for name in df.columns
                if name not in ("row_no", "received_at")
            )
        )
        return df.select(
            "row_no", F.unhex(F.sha2(F.to_json(payload), 256)).alias("digest")
        )

    hashes_by_kind = {
        kind: hash_rows(extracts[name])
        for name, (kind, _, _) in EVENT_EXTRACTS.items()
        if name in extracts
    }
    hashes = materialize_table(union_with_source(hashes_by_kind, "kind"))
    dedupe_keys = ["kind", "digest"]
    counts = hashes.groupBy(dedupe_keys).agg(
        F.min("row_no").alias("original_row_no"), F.count("*").alias("times")
    )
    duplicates = hashes.join(
        broadcast_if_small(counts.filter("times > 1")), dedupe_keys
    )
    return duplicates.filter("row_no > original_row_no").select(
        *EVENT_KEY, "original_row_no"
    )


class EventHistory:
    """An event history stored under ``root``. If omitted, a new history is created in the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.store = VersionedFolder(spark, root)
        self._events = SegmentedTable(
            self.store, _EVENT_SCHEMA, partition_by="event_month", name="events"
        )
        corrections_store = VersionedFolder(
            spark, join_path(self.store.root, "_corrections")
        )
        self._corrections = SegmentedTable(corrections_store, keys=EVENT_KEY)

    def add(self, delivery: str, extracts: Mapping[str, DataFrame]) -> None:
        """Append the events in a delivery's extracts. Idempotent per delivery name."""
        self._events.add(typed_events(extracts), delivery)

    def restate(self, correction: str, extracts: Mapping[str, DataFrame]) -> None:
        """Upsert events by ``row_no``, including events that were withdrawn or have not been delivered yet.

        Rows sharing a ``row_no`` are deduplicated to the latest received. A later correction overrides an earlier one.
        """
        restated = keep_last(typed_events(extracts), EVENT_KEY, ["received_at"])
        self._correct(correction, restated.withColumn("withdrawn", F.lit(False)))

    def withdraw(self, correction: str, events: DataFrame) -> None:
        """Soft-delete the events matching on ``kind`` and ``row_no``. A later correction can restate them."""
        self._correct(
            correction,
            events.selectExpr(
                "kind", "bigint(row_no) AS row_no", "true AS withdrawn"
            ).distinct(),
        )

    def has_correction(self, correction: str) -> bool:
        """Return whether a correction with this name was already recorded, in which case repeating it is a no-op."""
        return self._corrections.store.includes(correction)

    def events(self) -> DataFrame:
        """Return all events, regardless of date, with corrections applied."""
        return self.events_at(self.position(), lambda month: True)

    def window(self, as_of: date, months: int) -> DataFrame:
        """Return the events in the ``months`` 30-day months before ``as_of``, plus later and undated events."""
        recent = self.events_at(
            self.position(), make_recent_month_filter(as_of, months)
        )
        return filter_lookback_window(recent, "event_date", as_of, months)

    def position(self) -> HistoryPosition:
        """Return the current position, which remains readable after further deliveries and corrections."""
        return HistoryPosition(
            self.store.current_number(), self._corrections.store.current_number()
        )

    def events_at(
        self, position: HistoryPosition, month_filter: PartitionFilter
    ) -> DataFrame:
        """Return uncorrected events in matching months and all restated events, as a correction can change the month."""
        delivered = self._no_events()
        if position.events:
            delivered = self._events.scan(
                self.store.folder(position.events), month_filter
            )
        if not position.corrections:
            return delivered
        corrections = self._corrections_at(position)
        unchanged = delivered.join(
            broadcast_if_small(corrections.select(EVENT_KEY)), EVENT_KEY, "anti"
        )
        return union_all(
            [unchanged, corrections.filter("NOT withdrawn").drop("withdrawn")]
        )

    def corrected_months(
        self, old: HistoryPosition, new: HistoryPosition, month_filter: PartitionFilter
    ) -> DataFrame:
        """Return each ``kind`` and ``event_month`` affected by the corrections between two positions.

        The scan of delivered events is pruned to the key columns and the months matching ``month_filter``.
        """
        delta = materialize(
            self._corrections_at(new).subtract(self._corrections_at(old))
        )
        replaced = self.events_at(old, month_filter).join(
            broadcast_if_small(delta.select(EVENT_KEY)), EVENT_KEY, "semi"
        )
        return (
            union_all([replaced, delta.filter("NOT withdrawn")])
            .select("kind", "event_month")
            .distinct()
        )

    def uncorrected(
        self, extracts: Mapping[str, DataFrame], position: HistoryPosition
    ) -> dict[str, DataFrame]:
        """Return the extracts without the events already restated or withdrawn as of ``position``."""
        filtered = dict(extracts)
        for name, (kind, _, _) in EVENT_EXTRACTS.items():
            if (
                position.corrections
                and name in filtered
                and "row_no" in drop_file_order(filtered[name]).columns
            ):
                corrected_keys = (
                    self._corrections_at(position)
                    .filter(F.col("kind") == kind)
                    .select("row_no")
                )
                filtered[name] = filtered[name].join(
                    broadcast_if_small(corrected_keys), "row_no", "anti"
                )
        return filtered

    def _correct(self, correction: str, df: DataFrame) -> None:
        if self.has_correction(correction):
            return
        df = materialize(df)
        kinds = [kind for kind, _, _ in EVENT_EXTRACTS.values()]
        if not df.filter(
            F.isnull("row_no") | F.isnull("kind") | ~F.col("kind").isin(kinds)
        ).isEmpty():
            raise ValueError(
                f"Each row of the correction {correction} needs a row_no and one of the kinds {kinds}."
            )
        self._corrections.add(df, correction)

    def _no_events(self) -> DataFrame:
        return self.store.spark.read.schema(_EVENT_SCHEMA).parquet()

    def _corrections_at(self, position: HistoryPosition) -> DataFrame:
        """Return the latest correction per event, with all ``EVENT_COLUMNS`` even if there are only withdrawals."""
        empty_df = self._no_events().withColumn("withdrawn", F.lit(False))
        if not position.corrections:
            return empty_df
        return union_all(
            [
                empty_df,
                self._corrections.read(
                    self._corrections.store.folder(position.corrections)
                ),
            ]
        )


def monthly_timeline(events: DataFrame) -> DataFrame:
    """Aggregate penalties and citations per ``ccn`` and ``event_month`` with any events. Missing totals are 0."""
    return (
        events.filter("ccn IS NOT NULL")
        .groupBy("ccn", "event_month")
        .agg(
            F.count_if(F.col("kind") == "penalty").alias("penalty_events"),
            F.zeroifnull(F.sum("fine_amount")).alias("total_fines_usd"),
            F.zeroifnull(F.max("is_denial")).alias(DENIAL_FLAG),
            F.count_if(F.col("kind") == "citation").alias("citation_count"),
            F.zeroifnull(F.sum("severity_weight")).alias("severity_weight_sum"),
        )
    )


def withdraw_duplicate_events(
    history: EventHistory, extracts: Mapping[str, DataFrame]
) -> None:
    """Withdraw active events found by :func:`find_duplicate_events`. No-op without new deliveries since the last run."""
    correction = f"resent_up_to_version_{history.store.current_number()}"
    if not history.has_correction(correction):
        duplicates = broadcast_if_small(find_duplicate_events(extracts))
        history.withdraw(
            correction, history.events().join(duplicates, EVENT_KEY, "semi")
        )
