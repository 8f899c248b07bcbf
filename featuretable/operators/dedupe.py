"""Deduplication that keeps one complete row per key.

Rows are selected by aggregation, so each task shuffles one candidate per group regardless of group size, and the same
call works on streaming DataFrames. Null is treated as a regular key value and sorts first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.expressions import quoted


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    totals: dict[str, Column],
) -> DataFrame:
    retained_columns = [name for name in df.columns if name not in totals]
    fields = [
        *order,
        *(name for name in retained_columns if name not in keys and name not in order),
    ]
    row_struct = F.expr(f"struct({', '.join(map(quoted, fields))})")
    group_keys = [quoted(key) for key in keys]
    if len(group_keys) > 1:
        # Spark uses a sort-based aggregate here, which is fastest when the leading key alone distinguishes the groups.
        group_keys.insert(0, F.xxhash64(*group_keys).alias("_group"))
    aggregated_df = df.groupBy(*group_keys).agg(
        agg_func(row_struct).alias("_row"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return aggregated_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in retained_columns
        ),
        *totals,
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Keep the first row of each group by ``order``, adding any ``totals`` aggregated over the whole group."""
    return _deduplicate(df, keys, order, F.min, totals)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Keep the last row of each group by ``order``, adding any ``totals`` aggregated over the whole group."""
    return _deduplicate(df, keys, order, F.max, totals)
