"""Aggregation of event rows into per-entity totals.

Each total keeps its source column name and uses a re-aggregatable function such as ``sum`` or ``max``. Rolling up
partial rollups therefore gives the same result as rolling up all their source rows, which incremental jobs rely on.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.dates import is_recent, recency_date
from featuretable.functions.expressions import quoted

Aggregations = Mapping[str, Callable[[str], Column]]

EVENT_DAY = "event_day"


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return (
        df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
        if keys
        else df
    )


def filter_lookback_window(
    df: DataFrame, date_column: str, as_of: date, months: int
) -> DataFrame:
    """Keep rows from the last ``months`` 30-day months, plus undated and future-dated rows."""
    return df.filter(is_recent(date_column, as_of, months))


def sum_or_zero(name: str) -> Column:
    """Sum a column, returning 0 if all values in the group are null."""
    return F.coalesce(F.sum(name), F.lit(0))


def roll_up(df: DataFrame, keys: Sequence[str], totals: Aggregations) -> DataFrame:
    """Group by ``keys`` and aggregate each column in ``totals``. Rows with a null key are dropped."""
    valid_df = drop_null_keys(df, keys)
    if not totals:
        return valid_df.select(*keys).distinct()
    return valid_df.groupBy(*keys).agg(
        *(agg_func(quoted(name)).alias(name) for name, agg_func in totals.items())
    )


def roll_up_events(
    df: DataFrame,
    keys: Sequence[str],
    totals: Aggregations,
    date_column: str,
    by_day: bool,
) -> DataFrame:
    """Apply :func:`roll_up`, also grouping by ``EVENT_DAY`` if ``by_day`` so old days can expire from the window."""
    if not by_day:
        return roll_up(df, keys, totals)
    return roll_up(
        df.withColumn(EVENT_DAY, recency_date(date_column)), [*keys, EVENT_DAY], totals
    )


def roll_up_scenarios(
    df: DataFrame,
    keys: Sequence[str],
    totals: Aggregations,
    label_column: str,
    scenarios: Mapping[object, Column],
) -> DataFrame:
    """Apply :func:`roll_up` under several row filters in one scan, writing the scenario name to ``label_column``.

    Rows are pre-aggregated by the set of scenarios they match. Only those partial totals are exploded per scenario,
    so the cost per input row barely grows with the number of scenarios.
    """
    flag_cols = {name: f"_counts_in_{index}" for index, name in enumerate(scenarios)}
    flagged_df = df.withColumns(
        {
            flag_cols[name]: condition.eqNullSafe(True)
            for name, condition in scenarios.items()
        }
    )
    partial_totals_df = roll_up(flagged_df, [*keys, *flag_cols.values()], totals)
    scenario_names = F.array(
        *(F.when(F.col(flag_col), name) for name, flag_col in flag_cols.items())
    )
    return roll_up(
        partial_totals_df.withColumn(label_column, F.explode(scenario_names)),
        [*keys, label_column],
        totals,
    )
