"""Combine both measure sources into one long table and select the latest row per facility and measure."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretable.functions.date_patterns import parse_date_by_patterns
from featuretable.functions.dates import parse_date
from featuretable.functions.expressions import (
    column,
    with_pushdown_barrier,
    string_array_sql,
)
from featuretable.functions.numbers import negate_where, parse_number
from featuretable.operators.combine import (
    LookupValues,
    flag_membership,
    union_with_source,
)
from featuretable.operators.dedupe import keep_last
from featuretable.operators.rollup import drop_null_keys
from featuretable.plans.facility_key import with_required_ccn, join_ccn_lookup, with_ccn

# Maps each measure extract to its source label.
MEASURE_SOURCES = {"qm_claims": "claims", "qm_mds": "mds"}

SERIES_KEY = ("ccn", "measure_id")

# Deduplication keeps the row that sorts last. "mds" sorts after "claims", and null dates sort first.
SOURCE_ORDER = ("source", "row_no")
LATEST_ORDER = ("period_end", *SOURCE_ORDER)

# Fraction of a measure's rows treated as recent, and the bitmask width (a long). Neither affects which row is selected.
_RECENT_SHARE, _MASK_BITS = 0.1, 64
_PERIOD_END_DAY_SQL = "unix_date(date(period_end))"


def union_measure_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the available measure extracts, unparsed, and add a ``source`` column."""
    dfs_by_source = {
        source: extracts[name]
        for name, source in MEASURE_SOURCES.items()
        if name in extracts
    }
    return union_with_source(dfs_by_source, "source")


def filter_valid_series_keys(df: DataFrame) -> DataFrame:
    """Add ``ccn`` and drop rows with a null ``ccn`` or ``measure_id``."""
    return with_required_ccn(df.filter("measure_id IS NOT NULL"))


def parse_measure_value(df: DataFrame) -> DataFrame:
    """Replace the string column ``measure_value`` with the numeric column ``value``."""
    return df.withColumn("value", parse_number("measure_value")).drop("measure_value")


def parse_period_end(df: DataFrame) -> DataFrame:
    """Parse ``period_end`` behind a pushdown barrier, for use before filtering on it."""
    return df.withColumn("period_end", with_pushdown_barrier(parse_date("period_end")))


def typed_measures(
    df: DataFrame,
    id_columns: Sequence[str] = SOURCE_ORDER,
    date_layouts: Sequence[str] = (),
) -> DataFrame:
    """Return ``id_columns``, the series key and the parsed value and period. ``date_layouts`` are tried first."""
    period_columns = (
        F.coalesce(parse_date_by_patterns(name, date_layouts), parse_date(name)).alias(
            name
        )
        for name in ("period_start", "period_end")
    )
    return parse_measure_value(with_ccn(df)).select(
        *id_columns, *SERIES_KEY, "value", *period_columns
    )


def negate_lower_is_better(
    measures: DataFrame,
    lower_is_better: LookupValues,
    columns: Sequence[str] = ("value",),
) -> DataFrame:
    """Negate ``columns`` for the ``lower_is_better`` measures, so that higher is always better."""
    flagged_df = flag_membership(measures, "measure_id", lower_is_better, "_is_inverse")
    return flagged_df.withColumns(
        {name: negate_where(column("_is_inverse"), name) for name in columns}
    ).drop("_is_inverse")


def get_latest_rows(
    df: DataFrame, carry: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Return the row with the latest ``period_end`` per facility and measure, even if its value is null.

    The period is parsed for every row, but the value only after deduplication. ``carry`` lists extra columns to keep
    from the latest row, and ``totals`` are aggregates over all rows in the group.
    """
    candidates_df = filter_valid_series_keys(df).select(
        *SERIES_KEY,
        "measure_value",
        *carry,
        parse_date("period_end").alias("period_end"),
        *SOURCE_ORDER,
    )
    latest_df = parse_measure_value(
        keep_last(candidates_df, SERIES_KEY, LATEST_ORDER, **totals)
    )
    return latest_df.select(*SERIES_KEY, "value", *carry, *LATEST_ORDER, *totals)


def _compute_recency_cutoffs(df: DataFrame) -> dict[str, int]:
    """Map each of the most frequent measures to the earliest ``period_end`` that counts as recent, in epoch days."""
    daily_counts_df = (
        df.filter("period_end IS NOT NULL")
        .groupBy("measure_id", F.expr(_PERIOD_END_DAY_SQL).alias("day"))
        .count()
    )
    measure_window = Window.partitionBy("measure_id")
    row_count = F.sum("count")
    cumulative_df = daily_counts_df.withColumns(
        {
            "total": row_count.over(measure_window),
            "since": row_count.over(measure_window.orderBy(F.desc("day"))),
        }
    )
    cutoffs_df = (
        cumulative_df.filter(F.col("since") >= F.col("total") * _RECENT_SHARE)
        .groupBy("measure_id", "total")
        .max("day")
    )
    return {
        measure_id: day
        for measure_id, _, day in cutoffs_df.orderBy(
            F.desc("total"), "measure_id"
        ).take(_MASK_BITS)
    }


def _drop_superseded_rows(df: DataFrame) -> DataFrame:
    """Drop the older rows of each series that has a recent row, without shuffling them. They cannot be the latest.

    Each facility's recently reported measures are encoded as a bitmask, so the lookup has at most one row per facility.
    A series keeps all its rows if it has no recent row or its measure is too infrequent to be assigned a bit.
    """
    cutoffs = _compute_recency_cutoffs(df)
    if not cutoffs:
        return df
    indexed_df = df.withColumn(
        "_place",
        F.expr(f"int(array_position({string_array_sql(cutoffs)}, measure_id)) - 1"),
    )
    measure_bit = F.expr("IF(_place < 0, 0L, shiftleft(1L, _place))")
    is_recent = F.expr(_PERIOD_END_DAY_SQL) >= F.get(
        F.lit(list(cutoffs.values())), "_place"
    )
    recent_masks_df = (
        indexed_df.filter(is_recent)
        .groupBy("ccn")
        .agg(F.bit_or(measure_bit).alias("_reported"))
    )
    has_no_recent_row = F.zeroifnull("_reported").bitwiseAND(measure_bit) == 0
    return (
        join_ccn_lookup(indexed_df, recent_masks_df)
        .filter(is_recent | has_no_recent_row)
        .select(df.columns)
    )


def get_latest_typed_rows(typed_df: DataFrame) -> DataFrame:
    """Like :func:`get_latest_rows`, for stored rows parsed by :func:`typed_measures`. Scans the input three times.

    Superseded rows are dropped first: in a large history each task reads roughly one period, so aggregation alone
    would sort and shuffle most of the rows.
    """
    valid_df = drop_null_keys(typed_df, SERIES_KEY).select(
        *SERIES_KEY, "value", *LATEST_ORDER
    )
    return keep_last(_drop_superseded_rows(valid_df), SERIES_KEY, LATEST_ORDER)


def get_last_rows_by_source_order(df: DataFrame) -> DataFrame:
    """Return the last row in source order per facility and measure, for files without periods. Null keys are grouped too."""
    candidates_df = with_ccn(df).select(*SOURCE_ORDER, *SERIES_KEY, "measure_value")
    return parse_measure_value(keep_last(candidates_df, SERIES_KEY, SOURCE_ORDER))
