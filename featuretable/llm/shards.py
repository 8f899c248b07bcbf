"""Sharded binary output in key order: range partitioning, file commits and the manifest.

Shard assignment is deterministic regardless of input partitioning, so a task retried after an executor loss writes the
same files. A file is renamed to its final name only once it is complete, and is part of the dataset only if it is
listed in the manifest, which Spark commits last.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuretable.llm.arrays import ROW_OVERHEAD_BYTES
from featuretable.llm.tasks import Batches, map_batches, map_column
from featuretable.sources.filesystem import join_path, qualify_path
from featuretable.sources.versions import VersionedFolder

SHARD_BYTES = 32 * 2**20
MAX_SHARDS = 2**15
MANIFEST_NAME = "manifest"

_SAMPLES_PER_SHARD = 32


def shard_sort_key(key_col: str, *content_cols: str) -> Column:
    """Build a sort key from an integer key (nulls first) and a hash tiebreaker, which also splits hot keys."""
    return F.struct(
        F.coalesce(key_col, F.lit(-(2**63))).alias("key"),
        F.xxhash64(key_col, *content_cols).alias("tie"),
    )


def _to_record_array(sort_keys: pa.StructArray) -> np.ndarray:
    return np.rec.fromarrays(
        [field.to_numpy() for field in sort_keys.flatten()], names="key, tie"
    )


def compute_shard_bounds(
    df: DataFrame, order: Column, row_size: Column, shard_bytes: int = SHARD_BYTES
) -> np.ndarray:
    """Return the :func:`shard_sort_key` boundaries that split the rows into shards of about ``shard_bytes``.

    Boundaries are estimated from a hash-based sample weighted by ``row_size``. The sample size is capped, so for very
    large inputs the shards grow rather than exceed ``MAX_SHARDS`` in number.
    """
    # Rehash the tiebreaker. Otherwise only the first rows of each key would be sampled and hot keys would not be split.
    uniform = F.xxhash64(order["tie"]) / 2.0**64 + 0.5
    weighted = df.select(
        order.alias("order"),
        (uniform / (row_size + ROW_OVERHEAD_BYTES)).alias("priority"),
    )
    sample = weighted.filter(
        F.col("priority") < _SAMPLES_PER_SHARD / shard_bytes
    ).orderBy("priority")
    sort_keys = (
        sample.limit(MAX_SHARDS * _SAMPLES_PER_SHARD)
        .toArrow()["order"]
        .combine_chunks()
    )
    return np.unique(
        np.sort(_to_record_array(sort_keys))[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]
    )


def sort_into_shards(df: DataFrame, order: Column, bounds: np.ndarray) -> DataFrame:
    """Range-partition and sort the rows so that partition n holds shard n."""

    def get_shard_ids(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, _to_record_array(sort_keys), "right"), pa.int32()
        )

    keyed = df.withColumn("_order", order).withColumn(
        "_shard", map_column(F.col("_order"), get_shard_ids, "int")
    )
    partitioned = keyed.repartitionById(len(bounds) + 1, "_shard")
    return partitioned.sortWithinPartitions("_order.key", "_order.tie").drop(
        "_order", "_shard"
    )


def split_by_size[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[tuple[int, Iterator[Item]]]:
    """Split a stream into numbered parts with a total size of at most ``limit``. Larger items get their own part."""
    part_id = part_size = 0

    def assign_part(item: Item) -> int:
        nonlocal part_id, part_size
        if part_size and part_size + size_fn(item) > limit:
            part_id, part_size = part_id + 1, 0
        part_size += size_fn(item)
        return part_id

    return groupby(items, assign_part)


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access from within a task. ``folder`` must be an absolute path or a URI."""
    filesystem, path = _locate(join_path(folder, name))
    return filesystem.open_input_file(path)


@contextmanager
def committed_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file, renamed to ``name`` on success unless another attempt committed first."""
    filesystem, root = _locate(folder)
    temp_path = join_path(root, f"_{uuid.uuid4().hex}.open")
    final_path = join_path(root, name)
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        if filesystem.get_file_info(final_path).type == FileType.NotFound:
            filesystem.move(temp_path, final_path)
    finally:
        if filesystem.get_file_info(temp_path).type == FileType.File:
            filesystem.delete_file(temp_path)


def publish_files(
    shards: DataFrame,
    writer: Callable[[Batches, str], Batches],
    schema: str,
    output_dir: str | None,
) -> str:
    """Write the shards, publish them as the current version of ``output_dir``, and return that version's folder.

    ``writer(batches, folder)`` writes the files for one shard and yields their manifest rows. The names in the ``file``
    column must sort in the same order as the data.
    """
    spark = shards.sparkSession
    with VersionedFolder(spark, output_dir).publish() as folder:
        uri = qualify_path(spark, folder)
        map_batches(shards, lambda batches: writer(batches, uri), schema).write.parquet(
            join_path(folder, MANIFEST_NAME)
        )
    return folder


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which has one row per file in the dataset."""
    return spark.read.parquet(join_path(folder, MANIFEST_NAME))


def read_files(
    manifest: DataFrame,
    folder: str,
    reader: Callable[[pa.NativeFile, dict], Batches],
    schema: str,
) -> DataFrame:
    """Call ``reader(file, manifest_row)`` for each file in the manifest, using one task per file."""
    uri = qualify_path(manifest.sparkSession, folder)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_file(uri, entry["file"]) as file:
                    yield from reader(file, entry)

    numbered = manifest.withColumn(
        "_task", F.row_number().over(Window.orderBy("file")) - 1
    )
    return map_batches(
        numbered.repartitionById(max(manifest.count(), 1), "_task"),
        read_partition,
        schema,
    )
