"""CSV tables and text files at fixed paths, which each run overwrites using a crash-safe commit::

    <root>/gold/part-00000.csv ...
    <root>/report.txt
    <root>/_outputs.json      manifest of the outputs written by this library, and whether the last commit is complete
    <root>/_staging/          empty between runs

Each run writes all its outputs to its own scratch folder, so a failed run changes nothing. The files are then given
their final names inside ``_staging``, the manifest marks the commit as pending, and each file is renamed over its
previous version. Once the manifest is written, any later run can finish the commit without the original input.

Outputs are overwritten but never deleted, and only if the manifest lists them. A stale part file from an earlier run is
replaced with a header-only file, so every table folder contains exactly the latest run's rows. Concurrent writers are
not supported. For a consistent read, either check that the manifest is ``complete`` and has the same ``run`` before and
after reading, or use :meth:`OutputFolder.snapshot`.
"""

import json
import warnings
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from featuretable.runtime import map_concurrently, materialize, new_scratch_path
from featuretable.sources.csv_files import read_csv_parts
from featuretable.sources.filesystem import (
    exists,
    is_folder,
    join_path,
    list_names,
    move_file,
    read_first_line,
    read_text,
    scratch_folder,
    write_bytes,
)

RECORD_FILE = "_outputs.json"
STAGING_FOLDER = "_staging"


def _part_file_name(number: int) -> str:
    return f"part-{number:05d}.csv"


@dataclass(frozen=True)
class OutputManifest:
    """The latest ``run`` number, whether its commit is ``complete``, part counts per table, and non-table files."""

    run: int = 0
    complete: bool = True
    tables: dict[str, int] = field(default_factory=dict)
    files: list[str] = field(default_factory=list)

    @property
    def paths(self) -> list[str]:
        """All output file paths, relative to the root."""
        parts = (
            join_path(table, _part_file_name(number))
            for table, count in self.tables.items()
            for number in range(count)
        )
        return [*parts, *self.files]


class OutputFolder:
    """A folder of outputs with fixed names. ``root`` defaults to a new path in the cluster's shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "output")
        self._staging = join_path(self.root, STAGING_FOLDER)

    def record(self) -> OutputManifest:
        """Read the manifest, or return an empty one if none exists."""
        path = join_path(self.root, RECORD_FILE)
        return (
            OutputManifest(**json.loads(read_text(self.spark, path)))
            if exists(self.spark, path)
            else OutputManifest()
        )

    def recover(self) -> OutputManifest:
        """Finish the last commit if it is incomplete, and return the manifest."""
        manifest = self.record()
        if manifest.complete:
            return manifest

        def commit_file(path: str) -> None:
            if exists(self.spark, self._staged(path)):
                move_file(self.spark, self._staged(path), join_path(self.root, path))

        map_concurrently(self.spark, commit_file, manifest.paths)
        return self._write_record(replace(manifest, complete=True))

    def snapshot(
        self, tables: Collection[str], attempts: int = 5
    ) -> tuple[int, dict[str, DataFrame]]:
        """Return the latest run number and materialized copies of ``tables``, as strings, with rows from that run only.

        This never writes to the folder: after an interrupted commit, each part file is read from its current location,
        staged or published. The read is retried if a concurrent commit moves files.
        """
        for _ in range(attempts):
            run, paths_by_table = initial_state = self._locate(tables)
            try:
                snapshots = {
                    table: materialize(read_csv_parts(self.spark, files))
                    for table, files in paths_by_table.items()
                }
            except (PySparkException, Py4JJavaError):
                if self._locate(tables) == initial_state:
                    raise
            else:
                if self._locate(tables) == initial_state:
                    return run, snapshots
        raise TimeoutError(
            f"The outputs in {self.root} were replaced during each of {attempts} attempts to read them."
        )

    @contextmanager
    def publish(self, names: Collection[str] = ()) -> Iterator[str]:
        """Yield an empty scratch folder, and commit the CSV tables and files in it if the block exits without error.

        Raises ``FileExistsError`` if an output would overwrite a path that this library did not write. Outputs listed
        in ``names`` are checked before the block runs.
        """
        previous = self.recover()
        self._refuse_foreign(self.root, {*names} - {*previous.tables, *previous.files})
        for name in list_names(self.spark, self._staging):
            if is_folder(self.spark, orphaned_path := join_path(self._staging, name)):
                warnings.warn(
                    f"{orphaned_path} was left by a run that was killed, and can be removed.",
                    stacklevel=3,
                )
        with scratch_folder(self.spark, self._staging) as folder:
            yield folder
            manifest = self._stage(folder, self.recover())
        self._write_record(manifest)
        self.recover()

    def _staged(self, path: str) -> str:
        return join_path(self._staging, path.replace("/", "."))

    def _locate(self, tables: Collection[str]) -> tuple[int, dict[str, list[str]]]:
        """Return the run number in the manifest and the current paths of each table's part files."""
        manifest = self.record()
        if missing_tables := sorted({*tables} - manifest.tables.keys()):
            raise FileNotFoundError(f"{self.root} has no output {missing_tables[0]}.")
        staged_names = (
            [] if manifest.complete else list_names(self.spark, self._staging)
        )
        staged_paths = {join_path(self._staging, name) for name in staged_names}

        def resolve_part_path(table: str, number: int) -> str:
            path = join_path(table, _part_file_name(number))
            return (
                self._staged(path)
                if self._staged(path) in staged_paths
                else join_path(self.root, path)
            )

        return manifest.run, {
            name: [
                resolve_part_path(name, number)
                for number in range(manifest.tables[name])
            ]
            for name in tables
        }

    def _refuse_foreign(self, folder: str, new_names: Collection[str]) -> None:
        if conflicts := sorted({*new_names} & {*list_names(self.spark, folder)}):
            raise FileExistsError(
                f"{join_path(folder, conflicts[0])} is not an output of this library; move it away."
            )

    def _stage(self, folder: str, previous: OutputManifest) -> OutputManifest:
        """Stage a new version of every output, existing or new, and return the pending manifest."""
        written_names = list_names(self.spark, folder)
        self._refuse_foreign(
            self.root, {*written_names} - {*previous.tables, *previous.files}
        )
        tables = {
            name
            for name in written_names
            if is_folder(self.spark, join_path(folder, name))
        }
        files = sorted({*written_names, *previous.files} - tables)
        for name in files:
            if name not in written_names:
                write_bytes(self.spark, join_path(folder, name), b"")
            move_file(self.spark, join_path(folder, name), self._staged(name))

        def stage_table(table: str) -> int:
            return self._stage_table(
                join_path(folder, table), table, previous.tables.get(table, 0)
            )

        part_counts = map_concurrently(
            self.spark, stage_table, sorted({*tables, *previous.tables})
        )
        return OutputManifest(
            previous.run + 1,
            False,
            {table: count for table, count in part_counts.items() if count},
            files,
        )

    def _stage_table(
        self, source_folder: str, table: str, previous_part_count: int
    ) -> int:
        """Stage a table's part files with sequential numbers, adding header-only files to overwrite stale parts."""
        parts = [
            join_path(source_folder, name)
            for name in list_names(self.spark, source_folder)
            if name.startswith("part-")
        ]
        target_folder = join_path(self.root, table)
        self._refuse_foreign(
            target_folder,
            [
                _part_file_name(number)
                for number in range(previous_part_count, len(parts))
            ],
        )
        existing_names = set(list_names(self.spark, target_folder))
        if stale_numbers := [
            number
            for number in range(len(parts), previous_part_count)
            if _part_file_name(number) in existing_names
        ]:
            header = read_first_line(
                self.spark,
                (
                    parts[0]
                    if parts
                    else join_path(target_folder, _part_file_name(stale_numbers[0]))
                ),
            )
            for number in range(len(parts), stale_numbers[-1] + 1):
                parts.append(join_path(source_folder, _part_file_name(number)))
                write_bytes(self.spark, parts[-1], f"{header}\n".encode())
        for number, part in enumerate(parts):
            move_file(
                self.spark,
                part,
                self._staged(join_path(table, _part_file_name(number))),
            )
        return len(parts)

    def _write_record(self, manifest: OutputManifest) -> OutputManifest:
        write_bytes(
            self.spark,
            self._staged(RECORD_FILE),
            json.dumps(asdict(manifest), indent=1).encode(),
            rewrite=True,
        )
        move_file(
            self.spark, self._staged(RECORD_FILE), join_path(self.root, RECORD_FILE)
        )
        return manifest
