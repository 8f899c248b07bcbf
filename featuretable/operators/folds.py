"""Fold assignment for group k-fold cross-validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featuretable.functions.expressions import quoted
from featuretable.operators.combine import join_group_statistics
from featuretable.operators.schema import select_available
from featuretable.runtime import collect_lookup, materialize

MAX_FOLDS = 100

# Groups of equal size are split into this many chunks, so that no single task has to rank them all.
_CHUNKS_PER_GROUP_SIZE = 256


def list_folds(df: DataFrame, fold_col: str) -> list:
    """Return the sorted distinct folds. Each fold costs a pass over the data, so exceeding ``MAX_FOLDS`` raises."""
    return sorted(
        row[0]
        for row in collect_lookup(
            df.select(fold_col).dropna().distinct(), "folds", MAX_FOLDS
        )
    )


def _rank_groups_by_size(group_sizes_df: DataFrame) -> DataFrame:
    """Rank groups by descending size, adding the offsets ``groups_before`` and ``rows_before``, and ``all_rows``.

    The unpartitioned window processes only one row per chunk, and n rows have at most sqrt(2n) distinct group sizes.
    """
    chunked_df = group_sizes_df.withColumn(
        "run", F.pmod("_group", F.lit(_CHUNKS_PER_GROUP_SIZE))
    )
    chunk_keys = ["rows", "run"]
    preceding_window = Window.orderBy(F.desc("rows"), "run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        chunked_df.groupBy(chunk_keys)
        .count()
        .select(
            *chunk_keys,
            F.zeroifnull(F.sum("count").over(preceding_window)).alias("first_group"),
            F.zeroifnull(F.expr("sum(count * rows)").over(preceding_window)).alias(
                "first_row"
            ),
            F.expr("sum(count * rows) OVER () AS all_rows"),
        )
    )
    ranked_df = chunked_df.join(offsets_df, chunk_keys).withColumn(
        "place", F.rank().over(Window.partitionBy(chunk_keys).orderBy("_group")) - 1
    )
    return ranked_df.selectExpr(
        "*",
        "first_group + place AS groups_before",
        "first_row + place * rows AS rows_before",
    )


def assign_group_folds(
    df: DataFrame, group_col: str, output_col: str, folds: int = 5
) -> DataFrame:
    """Add a zero-based fold number that is the same for all rows of a group. Nulls form a single group.

    Groups are sorted by descending size and split into folds of roughly equal row count; a group larger than the
    target fold size gets its own fold. No fold is empty if there are enough groups, and the assignment does not depend
    on row order.
    """
    hashed_df = df.withColumn("_group", F.xxhash64(quoted(group_col)))
    group_sizes_df = materialize(
        hashed_df.groupBy("_group").agg(F.count("*").alias("rows"))
    )
    fold_expr = F.expr(f"int(least(groups_before, rows_before * {folds} DIV all_rows))")
    group_folds_df = _rank_groups_by_size(group_sizes_df).select(
        "_group", fold_expr.alias("_fold")
    )
    assigned_df = join_group_statistics(
        hashed_df, group_folds_df, ["_group"]
    ).withColumn(output_col, F.col("_fold"))
    return select_available(assigned_df, dict.fromkeys([*df.columns, output_col]))
