"""Write and publish a job's output tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from featuretable.runtime import map_concurrently
from featuretable.sources.csv_files import write_csv
from featuretable.sources.filesystem import join_path
from featuretable.sources.versions import VersionedFolder

Writer = Callable[[DataFrame, str], None]


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a new Parquet table."""
    df.write.parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, writer: Writer = write_csv
) -> None:
    """Write the tables concurrently, each to a subfolder named after it."""
    if tables:
        spark = next(iter(tables.values())).sparkSession
        map_concurrently(
            spark, lambda name: writer(tables[name], join_path(folder, name)), tables
        )


def publish(
    tables: Mapping[str, DataFrame], output_dir: str | None, writer: Writer = write_csv
) -> str:
    """Publish the tables as the current version of ``output_dir`` and return the version folder."""
    spark = next(iter(tables.values())).sparkSession
    with VersionedFolder(spark, output_dir).publish() as version_dir:
        write_tables(tables, version_dir, writer)
    return version_dir
