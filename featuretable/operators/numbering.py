"""Consecutive row numbering that scales to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featuretable.functions.expressions import column
from featuretable.runtime import broadcast_if_small, materialize


def add_row_positions(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, in ascending ``order``, and the ``group_size``.

    Nulls sort first, and null keys form their own group. Tied rows get consecutive positions in arbitrary order.

    A window function would send each group to a single task. Range-sorting all rows instead lets a large group, or
    even a long run of ties, span several partitions. Only the counts per partition and group go through a window.
    """
    temp_names = [f"column_{index}" for index in range(len(df.columns))]
    aliases = dict(zip(df.columns, temp_names))
    # Materialize because a range sort reads its input twice and the generated IDs must stay stable.
    indexed_df = materialize(
        df.toDF(*temp_names).withColumn("serial", F.monotonically_increasing_id())
    )
    sorted_df = indexed_df.orderBy(*(aliases[name] for name in (*by, *order)), "serial")
    reindexed_df = sorted_df.withColumns(
        {"serial": F.monotonically_increasing_id(), "task": F.spark_partition_id()}
    )
    partitioned_df = materialize(reindexed_df).withColumn(
        "group", F.struct(F.lit(0), *(aliases[name] for name in by))
    )

    counts_df = partitioned_df.groupBy("group", "task").agg(
        F.count("*").alias("rows"), F.max("serial").alias("last")
    )
    group_window = Window.partitionBy("group")
    offsets_df = counts_df.select(
        "group",
        "task",
        (F.sum("rows").over(group_window.orderBy("task")) - 1 - F.col("last")).alias(
            "shift"
        ),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    joined_df = partitioned_df.join(broadcast_if_small(offsets_df), ["group", "task"])
    output_cols = (
        column(aliases[name]).alias(name)
        for name in df.columns
        if name.lower() not in ("position", "group_size")
    )
    return joined_df.select(
        *output_cols, (F.col("serial") + F.col("shift")).alias("position"), "group_size"
    )
