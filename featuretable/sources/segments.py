"""Append-only segmented tables, where each delivery writes only its own rows.

A table is a short list of immutable Parquet *segments*, tracked by an index in each version of the store. An unchanged
table therefore only needs its index copied to a new version. Rows with the same key are merged on read.
Once there are more than ``MAX_SEGMENTS``, the newest are compacted into one; an older segment is included only if it is
no larger than the newer ones combined. So a large segment is rewritten only after as many new rows have been added.

This module never deletes data. Use :func:`list_expirable_versions` to find the folders that are safe to delete.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuretable.operators.combine import union_all
from featuretable.operators.dedupe import keep_last
from featuretable.runtime import broadcast_if_small
from featuretable.sources.filesystem import (
    exists,
    join_path,
    list_names,
    read_text,
    write_text,
)
from featuretable.sources.versions import VersionedFolder

MAX_SEGMENTS = 8

_INDEX_SUFFIX = ".segments.json"

# If the oldest segment is this many times larger than the rest combined, reads shuffle only its rows with updated keys.
_BULK_FACTOR = 10

# A predicate on the value of the partition column.
PartitionFilter = Callable[[str], bool]


def _match_all_partitions(_: str) -> bool:
    return True


class Segment(NamedTuple):
    """A Parquet table at ``path``, relative to the store root, with its partition values if it is partitioned."""

    path: str
    rows: int
    schema: dict
    partitions: list[str]

    def keeping(self, predicate: PartitionFilter) -> "Segment":
        """Return a copy that points to the same files but lists only the partitions matching ``predicate``."""
        return self._replace(partitions=list(filter(predicate, self.partitions)))


def count_segments_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest segments to compact, given all segment sizes ordered oldest first."""
    if len(sizes) <= MAX_SEGMENTS:
        return 0
    count = 2
    while count < len(sizes) and sizes[-count - 1] <= sum(sizes[-count:]):
        count += 1
    return count


def list_expirable_versions(store: VersionedFolder) -> list[str]:
    """List older version folders, published or not, that hold no segment referenced by the current version."""
    current = store.current()
    indexes = (
        [
            name
            for name in list_names(store.spark, current)
            if name.endswith(_INDEX_SUFFIX)
        ]
        if current
        else []
    )
    if not indexes:
        raise ValueError(f"{store.root} is not a store of segmented tables.")
    tables = (
        SegmentedTable(store, name=index.removesuffix(_INDEX_SUFFIX))
        for index in indexes
    )
    referenced = {
        segment.path.partition("/")[0]
        for table in tables
        for segment in table.segments(current)
    }
    unreferenced = (
        name
        for name in list_names(store.spark, store.root)
        if name.isdigit() and name not in referenced
    )
    return [
        folder
        for name in unreferenced
        if (folder := join_path(store.root, name)) < current
    ]


@dataclass(frozen=True)
class SegmentedTable:
    """A segmented table called ``name`` in a versioned store.

    Without ``keys``, writes are appends. With ``keys``, they are upserts: each write must have one row per key, and the
    latest row wins unless ``combine`` is given to aggregate each key's rows. ``combine`` must accept its own output.
    ``schema`` is used while the table has no segments.
    """

    store: VersionedFolder
    schema: StructType | str | None = None
    keys: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None
    name: str = "rows"

    def segments(self, version: str | None = None) -> list[Segment]:
        """List the segments of the ``version`` folder, oldest first. Defaults to the current version."""
        if not (version := version or self.store.current()):
            return []
        if not exists(self.store.spark, self._index(version)):
            raise ValueError(
                f"{self.store.root} does not hold a table {self.name} in this format; use a new folder."
            )
        return [
            Segment(**entry)
            for entry in json.loads(read_text(self.store.spark, self._index(version)))
        ]

    def scan(
        self,
        version: str | None = None,
        partitions: PartitionFilter = _match_all_partitions,
    ) -> DataFrame:
        """Read the stored rows without merging by key. Pruned partitions are neither opened nor listed."""
        return union_all(self._open(self.segments(version), partitions))

    def read(self, version: str | None = None) -> DataFrame:
        """Read the table, merged to one row per key if it has keys."""
        segments = self.segments(version)
        base_df, *delta_dfs = self._open(segments)
        if not (self.keys and delta_dfs) or segments[0].rows < _BULK_FACTOR * sum(
            delta.rows for delta in segments[1:]
        ):
            return self._merge([base_df, *delta_dfs])
        key = F.struct(*self.keys)
        delta_keys = broadcast_if_small(union_all(delta_dfs).select(key.alias("_key")))
        key_matches = key == F.col("_key")
        merged_df = self._merge(
            [base_df.join(delta_keys, key_matches, "semi"), *delta_dfs]
        )
        return union_all([base_df.join(delta_keys, key_matches, "anti"), merged_df])

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, whose columns must be a subset of the key columns."""
        distinct_keys = broadcast_if_small(keys_df.distinct())
        return self._merge(
            [
                df.join(distinct_keys, keys_df.columns, "semi")
                for df in self._open(self.segments())
            ]
        )

    def changes(self, old_version: str | None, new_version: str) -> DataFrame:
        """Diff two version folders, returning each changed key with its other columns as ``old`` and ``new`` structs.

        A struct is null if the key is absent from that version, so ``old`` is always null without ``old_version``.
        Only keys in segments that the versions do not share can differ, so only their rows are shuffled.
        """
        before = self.segments(old_version) if old_version else []
        after = self.segments(new_version)
        key = F.struct(*self.keys)
        unshared = [
            segment
            for segment in (*before, *after)
            if (segment in before) != (segment in after)
        ]
        candidate_keys = (
            broadcast_if_small(
                union_all(self._open(unshared)).select(key.alias("_key"))
            )
            if before
            else None
        )

        def read_candidate_rows(segments: Sequence[Segment], alias: str) -> DataFrame:
            tables = self._open(segments)
            if candidate_keys is not None:
                tables = [
                    table.join(candidate_keys, key == F.col("_key"), "semi")
                    for table in tables
                ]
            merged_df = self._merge(tables)
            return merged_df.select(
                key.alias("_key"),
                F.struct(*merged_df.drop(*self.keys).columns).alias(alias),
            )

        joined_df = read_candidate_rows(before, "old").join(
            read_candidate_rows(after, "new"), "_key", "full"
        )
        return joined_df.filter("NOT old <=> new").select("_key.*", "old", "new")

    def add(self, df: DataFrame, delivery: str | None = None) -> None:
        """Publish a new version with the rows of ``df`` added. Repeating a ``delivery`` is a no-op."""
        if delivery and self.store.includes(delivery):
            return
        with self.store.publish(delivery) as version:
            self.stage(version, df)

    def stage(
        self,
        version: str,
        df: DataFrame | None,
        replace: bool = False,
        live: PartitionFilter = _match_all_partitions,
        overwritten: Collection[str] = (),
    ) -> None:
        """Stage the table in a pending version. If given, ``df`` is added, or replaces all rows if ``replace`` is set.

        Partitions that do not match ``live`` are dropped. This only updates the index and rewrites no data.
        Partitions in ``overwritten`` have their existing rows dropped in the same way, and keep only the new ones.
        """
        existing = [] if replace and df is not None else self.segments()
        segments = [
            segment.keeping(lambda partition: partition not in overwritten)
            for segment in existing
        ]
        if df is not None:
            new_segment = self._write(df, version, self.name)
            # Keep an empty segment only if no other segment has its schema, as it may add columns.
            if new_segment.rows or new_segment.schema not in (
                segment.schema for segment in segments
            ):
                segments.append(new_segment)
        segments = [segment.keeping(live) for segment in segments]
        if count := count_segments_to_compact([segment.rows for segment in segments]):
            merged_df = self._merge(self._open(segments[-count:]))
            segments[-count:] = [
                self._write(merged_df, version, f"{self.name}_compacted")
            ]
        write_text(
            self.store.spark,
            self._index(version),
            json.dumps([segment._asdict() for segment in segments]),
        )

    def _index(self, version: str) -> str:
        return join_path(version, self.name + _INDEX_SUFFIX)

    def _write(self, df: DataFrame, version: str, name: str) -> Segment:
        spark = self.store.spark
        location = join_path(version, name)
        prefix = f"{self.partition_by}="
        if self.partition_by:
            # Rebalance so that a small partition gets one file and AQE can split a large one across tasks.
            df.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            ).parquet(location)
        else:
            df.write.parquet(location)
        partitions = [
            entry.removeprefix(prefix)
            for entry in list_names(spark, location)
            if entry.startswith(prefix)
        ]
        row_count = spark.read.schema(df.schema).parquet(location).count()
        return Segment(
            join_path(version.rpartition("/")[2], name),
            row_count,
            df.schema.jsonValue(),
            partitions,
        )

    def _open(
        self,
        segments: Sequence[Segment],
        partitions: PartitionFilter = _match_all_partitions,
    ) -> list[DataFrame]:
        def read_segment(segment: Segment) -> DataFrame:
            location = join_path(self.store.root, segment.path)
            reader = self.store.spark.read.schema(StructType.fromJson(segment.schema))
            if not self.partition_by:
                return reader.parquet(location)
            paths = (
                f"{location}/{self.partition_by}={value}"
                for value in filter(partitions, segment.partitions)
            )
            return reader.option("basePath", location).parquet(*paths)

        return list(map(read_segment, segments)) or [
            self.store.spark.read.schema(self.schema).parquet()
        ]

    def _merge(self, tables: Sequence[DataFrame]) -> DataFrame:
        if not self.keys or len(tables) == 1:
            return union_all(tables)
        if self.combine:
            return self.combine(union_all(tables))
        indexed_df = union_all(
            table.withColumn("_segment", F.lit(index))
            for index, table in enumerate(tables)
        )
        return keep_last(indexed_df, self.keys, ["_segment"]).drop("_segment")
