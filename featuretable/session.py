"""SparkSession factory for the CLI. Every job also accepts a caller-provided session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "featuretable",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single Gold run generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Also the minimum split size. At the 4 MiB default, a single task parses about 400,000 compressed rows of text.
    "spark.sql.files.openCostInBytes": str(2**20),
}


def create_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``options``."""
    settings = {**DEFAULT_SPARK_CONF, **(options or {})}
    return SparkSession.builder.config(
        conf=SparkConf().setAll(list(settings.items()))
    ).getOrCreate()
