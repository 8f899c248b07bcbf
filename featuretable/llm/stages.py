"""Run a resumable pipeline of corpus stages.

A stage can take hours on a large corpus, so an application failure should not force earlier stages to rerun. Each
result is checkpointed to its own folder along with its lineage::

    <output>/toxicity/00000001/rows/...      the result, as Parquet
    <output>/toxicity/00000001/made_from     the input fingerprint and the versions of upstream stages
    <output>/toxicity/CURRENT                contains "00000001"

A result is reused only if its lineage still matches. Code changes are not detected, so use a new output folder after
changing a stage.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.operators.combine import union_all
from featuretable.sources.filesystem import join_path, read_text, write_text
from featuretable.sources.versions import VersionedFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ROWS, _MADE_FROM = "rows", "made_from"


def fingerprint_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    files = union_all(
        spark.read.load(join_path(data_dir, f"{name}.parquet"), "binaryFile")
        for name in tables
    )
    count, digest = files.select(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"


def publish_stages(
    docs: DataFrame,
    stages: Iterable[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    fingerprint: str,
) -> dict[str, DataFrame]:
    """Run the stages in order, skipping those that are up to date, and return the stored results by stage name.

    ``fingerprint`` must cover ``docs`` and every other input the stages read. Running a stage invalidates all
    downstream stages. Empty results are stored too.
    """
    spark = docs.sparkSession
    results = {}
    lineage = fingerprint
    for name, stage in stages:
        store = VersionedFolder(spark, join_path(output_dir, name))
        current_folder = store.current()
        if (
            current_folder is None
            or read_text(spark, join_path(current_folder, _MADE_FROM)) != lineage
        ):
            with store.publish() as folder:
                stage(spark, docs, data_dir).write.parquet(join_path(folder, _ROWS))
                write_text(spark, join_path(folder, _MADE_FROM), lineage)
        docs = results[name] = store.read(_ROWS)
        lineage += f"\n{name}, version {store.current_number()}"
    return results


def describe_stages(docs: DataFrame, results: Mapping[str, DataFrame]) -> str:
    """Return one line per stage with its input and output row counts, to help spot filters that drop too much."""
    counts = [df.count() for df in (docs, *results.values())]
    return "\n".join(
        f"{name}: {n_in} rows in, {n_out} out"
        for name, n_in, n_out in zip(results, counts, counts[1:])
    )
