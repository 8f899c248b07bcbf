"""Tests that the shard count grows with the input while shard size stays bounded."""

import pytest
from pyspark.sql import functions as F

from featuretable.llm.shards import (
    compute_shard_bounds,
    shard_sort_key,
    sort_into_shards,
)

SHARD_BYTES = 2**22


@pytest.mark.parametrize("count", [5_000, 100_000])
def test_shards_stay_under_twice_target_size_with_skewed_key(spark, count):
    df = spark.range(count).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id", "100 + id % 90 * 100 AS size"
    )
    sort_key = shard_sort_key("key", "id")
    sharded_df = sort_into_shards(
        df, sort_key, compute_shard_bounds(df, sort_key, F.col("size"), SHARD_BYTES)
    )
    sizes = [
        size
        for _, size in sharded_df.groupBy(F.spark_partition_id()).sum("size").collect()
    ]
    assert SHARD_BYTES / 2 < sum(sizes) / len(sizes) and max(sizes) < 2 * SHARD_BYTES
