"""Cluster-safe utilities for checkpointing, size-limited broadcasts and collects, and concurrent jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featuretable.sources.filesystem import remove_at_exit

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES = 64 * 2**20
MAX_LOOKUP_ROWS = 10_000
MAX_CONCURRENT_JOBS = 10

# A task reads at least one row group, and sorting one of Parquet's default 128 MiB size can take gigabytes.
ROW_GROUP_BYTES = 16 * 2**20

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_lock = threading.Lock()


def _get_temp_dir(spark: SparkSession) -> str:
    temp_dir = f"file:{tempfile.mkdtemp(prefix='featuretable-')}"
    remove_at_exit(spark, temp_dir)
    return temp_dir


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder, which ends with it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or _get_temp_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it is cheap to reuse and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_table(
    df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that later steps can read only part of a large result.

    ``compression`` overrides the session's codec. The files are removed when the application exits.
    """
    path = new_scratch_path(df.sparkSession, "table")
    writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        *partition_by
    )
    writer.parquet(path, compression=compression)
    remove_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableSize(NamedTuple):
    """A table's row count and JSON-serialized size, which approximates its memory footprint in a hash table."""

    rows: int
    bytes: int


def measure_size(df: DataFrame) -> TableSize:
    """Compute a table's row count and size in bytes in a single pass."""
    return TableSize(
        *df.selectExpr(
            "count(*)", "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()
    )


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table fits within ``BROADCAST_BYTES``.

    The table is materialized and measured unless ``max_bytes``, a known upper bound on its size, is within the limit.
    Larger tables fall back to a shuffle join, which lets adaptive query execution split skewed partitions.
    """
    if max_bytes is not None and max_bytes <= BROADCAST_BYTES:
        return F.broadcast(df)
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if measure_size(materialized).bytes <= BROADCAST_BYTES
        else materialized
    )


def collect_lookup(
    df: DataFrame, description: str, max_rows: int = MAX_LOOKUP_ROWS
) -> list[Row]:
    """Collect a small lookup, such as column names or codes, to the driver for use in a query plan.

    Raises ``ValueError`` if there are more than ``max_rows`` rows.
    """
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return rows


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs a Spark action asynchronously. Waits for all actions on exit.

    Running independent actions concurrently keeps the cluster utilized during stages with few tasks.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run an independent Spark action for each item concurrently and return the results keyed by item."""
    with job_pool(spark) as submit:
        futures = {item: submit(action, item) for item in items}
    return {item: future.result() for item, future in futures.items()}
