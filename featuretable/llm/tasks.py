"""Helpers for running this package's Arrow and NumPy code in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuretable.functions.expressions import column
from featuretable.llm.arrays import iter_byte_slices
from featuretable.runtime import broadcast_if_small, new_scratch_path
from featuretable.sources.filesystem import remove_at_exit, write_bytes

Batches = Iterator[pa.RecordBatch]

# Text is processed in slices of this size to bound worker memory and keep arrays in the CPU cache.
SLICE_BYTES = 2**18

# Use smaller batches than Spark's 64 MiB default, since several copies are held off-heap and in the Python workers.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

_PACKAGE_DIR = Path(__file__).parents[1]

# Maps each worker cache to its hit and miss counts as of the last release_memory() call.
_cache_uses: dict[Callable, tuple] = {}


def worker_cache(build: Callable) -> Callable:
    """Cache the last result of ``build`` across tasks, evicting it if unused between :func:`release_memory` calls."""
    cached_func = lru_cache(maxsize=1)(build)
    _cache_uses[cached_func] = cached_func.cache_info()
    return cached_func


def release_memory() -> None:
    """Clear idle caches and release freed memory, so reused workers do not retain the peak usage of earlier stages."""
    for cached_func, previous_info in _cache_uses.items():
        if cached_func.cache_info() == previous_info:
            cached_func.cache_clear()
        _cache_uses[cached_func] = cached_func.cache_info()
    # NumPy and the tokenizers also allocate from the system pool.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    """Ship the package to the executors once per application, so it does not need to be installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                zipfile.ZipInfo(source.relative_to(_PACKAGE_DIR.parent).as_posix()),
                source.read_bytes(),
            )
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    remove_at_exit(spark, path)
    context.addPyFile(path)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and set a small Arrow batch size, unless the session already configures one."""
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sanitize_text(col_name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(col_name).cast("string")), F.lit(""))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package."""

    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def map_column(
    col: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF. It must return an array of the same length as its input."""

    def wrapper(batch: pa.Array) -> pa.Array:
        result = func(batch)
        release_memory()
        return result

    _prepare_session(SparkSession.active())
    # Marked nondeterministic only to stop the optimizer from evaluating the UDF twice when its result is filtered.
    return F.arrow_udf(wrapper, return_type).asNondeterministic()(col)


def map_texts(
    col_name: str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Like :func:`map_column`, for a text column. ``func`` receives complete, non-null texts, one slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_byte_slices(texts, SLICE_BYTES)
            ]
        )

    return map_column(sanitize_text(col_name), apply_to_slices, return_type)


def make_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is not a prefix of any column name in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    field_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    other_cols = [
        column(name) for name in df.columns if name.lower() not in field_names
    ]
    temp_col = make_temp_column_name(df)
    return df.select(*other_cols, struct.alias(temp_col)).select(
        *other_cols, f"{temp_col}.*"
    )


def document_key() -> Column:
    """Build a key from ``doc_id`` and a hash of ``text``, to identify documents even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(sanitize_text("text")).alias("text_hash"))


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose :func:`document_key` is not in the single-column DataFrame ``keys``."""
    key_col = make_temp_column_name(docs)
    return docs.join(
        broadcast_if_small(keys.toDF(key_col)), document_key() == F.col(key_col), "anti"
    )
