"""Helpers for ``ccn``, the six-digit certification number used as the facility join key across extracts."""

from pyspark.sql import DataFrame

from featuretable.functions.expressions import with_pushdown_barrier
from featuretable.functions.keys import KEY_WIDTH, normalize_key
from featuretable.runtime import broadcast_if_small

# Upper bound on the size of a number or short code in Spark.
_BYTES_PER_CELL = 16


def with_ccn(extract: DataFrame) -> DataFrame:
    """Add ``ccn`` by normalizing the raw ``provider_number``; null if it contains no digits."""
    return extract.withColumn("ccn", normalize_key("provider_number"))


def with_required_ccn(extract: DataFrame) -> DataFrame:
    """Add ``ccn`` and drop the rows where it is null."""
    return extract.withColumn(
        "ccn", with_pushdown_barrier(normalize_key("provider_number"))
    ).filter("ccn IS NOT NULL")


def join_ccn_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join a lookup with one row per ``ccn`` and a few numeric or code columns, without shuffling ``df``.

    A six-digit key has at most a million values, so the lookup size is bounded however large the extracts grow.
    Broadcasting it also avoids skew when one facility accounts for a large share of the rows.
    """
    max_bytes = 10**KEY_WIDTH * len(lookup.columns) * _BYTES_PER_CELL
    return df.join(broadcast_if_small(lookup, max_bytes), "ccn", "left")
