"""Publish a set of tables atomically, without overwriting existing data.

Spark cannot replace several tables atomically, and its overwrite mode deletes the old data before the new data
exists. So each version is written to a new numbered folder, and is committed only once its marker file exists::

    <root>/00000001/gold/...
    <root>/00000002/gold/...       left by an interrupted run; ignored
    <root>/00000003/gold/...       the current version
    <root>/CURRENT                 contains "00000003", for external readers
    <root>/_published/00000001
    <root>/_published/00000003
    <root>/_deliveries/july        contains the version number of the latest attempt to ingest that delivery

Finding the current version or a delivery takes a few file lookups, regardless of the number of versions. Only one
writer at a time is supported. Expiring superseded folders is left to the storage retention policy.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featuretable.runtime import new_scratch_path
from featuretable.sources.filesystem import (
    exists,
    join_path,
    list_names,
    read_text,
    write_bytes,
    write_text,
)

CURRENT_FILE = "CURRENT"


def _format_version(number: int) -> str:
    return f"{number:08d}"


class VersionedFolder:
    """A folder of numbered versions. ``root`` defaults to a new path in the cluster's shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "output")
        self._markers = join_path(self.root, "_published")

    def folder(self, number: int) -> str:
        """Return the folder for a version number."""
        return join_path(self.root, _format_version(number))

    def versions(self) -> list[str]:
        """List the folders of all published versions, oldest first."""
        return [
            join_path(self.root, marker)
            for marker in list_names(self.spark, self._markers)
        ]

    def current_number(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        return self._find_end()[0]

    def current(self) -> str | None:
        """Return the folder of the latest published version, or None if there is none."""
        return self.folder(number) if (number := self.current_number()) else None

    def includes(self, delivery: str) -> bool:
        """Return whether this delivery has already been committed in a published version."""
        return self._is_published(self._read_number(self._delivery_file(delivery)))

    def read(
        self, table: str, schema: StructType | str | None = None
    ) -> DataFrame | None:
        """Read a Parquet table from the current version, or return None if it does not exist."""
        version_dir = self.current()
        if version_dir is None or not exists(self.spark, join_path(version_dir, table)):
            return None
        return self.spark.read.load(join_path(version_dir, table), "parquet", schema)

    @contextmanager
    def publish(self, delivery: str | None = None) -> Iterator[str]:
        """Yield a new folder to write to, and commit it as the current version if the block succeeds."""
        number = self._find_end()[1]
        # Reserve the version number so that neither a restart nor a second writer can reuse the folder.
        write_text(self.spark, join_path(self.folder(number), "_STARTED"), "")
        yield self.folder(number)
        if delivery:
            self._write_number(self._delivery_file(delivery), number)
        write_text(self.spark, join_path(self._markers, _format_version(number)), "")
        self._write_number(join_path(self.root, CURRENT_FILE), number)

    def _find_end(self) -> tuple[int, int]:
        """Return the current and next free version numbers. ``CURRENT`` is only a hint; a crash can leave it stale."""
        current = self._read_number(join_path(self.root, CURRENT_FILE))
        if not self._is_published(current):
            current = max(map(int, list_names(self.spark, self._markers)), default=0)
        for number in count(current + 1):
            if not exists(self.spark, self.folder(number)):
                return current, number
            if self._is_published(number):
                current = number

    def _is_published(self, number: int) -> bool:
        return exists(self.spark, join_path(self._markers, _format_version(number)))

    def _delivery_file(self, delivery: str) -> str:
        return join_path(
            self.root, "_deliveries", quote(delivery, safe="").replace(".", "%2E")
        )

    def _read_number(self, path: str) -> int:
        return int(read_text(self.spark, path) or 0) if exists(self.spark, path) else 0

    def _write_number(self, path: str, number: int) -> None:
        write_bytes(self.spark, path, _format_version(number).encode(), rewrite=True)
