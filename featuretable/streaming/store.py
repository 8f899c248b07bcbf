"""Checkpoint and output table storage for streaming queries."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from featuretable.runtime import new_scratch_path
from featuretable.sources.filesystem import exists, join_path, read_text, write_text
from featuretable.sources.segments import SegmentedTable
from featuretable.sources.versions import VersionedFolder


class StreamStore:
    """A stream's checkpoint and output tables under one root. Restarting with the same root resumes the stream.

    Without a trigger ``interval`` such as ``"5 minutes"``, the query processes all available data and then stops.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, interval: str | None = None
    ):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "stream")
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch's new or updated rows. A restart may replay the last batch."""
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**self._trigger)
            .foreachBatch(process_batch)
        )
        return writer.option(
            "checkpointLocation", join_path(self.root, "checkpoint")
        ).start()

    def require_basis(self, settings: Mapping[str, object]) -> None:
        """Persist the settings that the stream's state depends on, and raise if they differ on resume."""
        path = join_path(self.root, "basis.json")
        settings_json = json.dumps(settings, default=str, sort_keys=True)
        if not exists(self.spark, path):
            write_text(self.spark, path, settings_json)
        elif (stored_json := read_text(self.spark, path)) != settings_json:
            raise ValueError(
                f"{self.root} was started with {stored_json}, not {settings_json}; use a new folder."
            )

    def maintain(
        self, table: str, agg_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Keep ``table`` in sync with a streaming aggregate that has one row per ``keys``.

        Each micro-batch upserts only the rows that changed. They are complete rows, so replaying a batch is idempotent.
        """
        target_table = self.table(table, agg_df.schema, keys)
        return self.start(agg_df, lambda updates_df, _: target_table.add(updates_df))

    def folder(self, table: str) -> VersionedFolder:
        """Return the versioned folder for a table."""
        return VersionedFolder(self.spark, join_path(self.root, table))

    def table(
        self, table: str, schema: StructType | str, keys: Sequence[str]
    ) -> SegmentedTable:
        """Return a table that micro-batches upsert into by key. It is empty before the first batch."""
        return SegmentedTable(self.folder(table), schema, keys)
