"""State and national z-scores for measures, based on peer statistics or published benchmarks."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretable.functions.dates import start_of_day
from featuretable.functions.numbers import zscore
from featuretable.operators.clean import parse_numbers
from featuretable.operators.combine import LookupValues
from featuretable.operators.dedupe import keep_first, keep_last
from featuretable.operators.rollup import drop_null_keys
from featuretable.operators.scale import group_moments, zscore_by_peers
from featuretable.plans.layouts import BENCHMARK_STATISTICS
from featuretable.plans.measures.panel import (
    LATEST_ORDER,
    SERIES_KEY,
    filter_valid_series_keys,
    negate_lower_is_better,
    parse_period_end,
    parse_measure_value,
)
from featuretable.runtime import broadcast_if_small, materialize, measure_size

PEER_GROUP = ("state", "measure_id")
SCORE_COLUMNS = ("qm_domain_z_state", "qm_domain_z_us")


def peer_zscores(measures_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``qm_z_state`` and ``qm_z_us`` to latest rows with a ``state`` column, using statistics from the same rows.

    Rows with a null state get no state score but count toward the national statistics. ``within`` adds grouping
    columns to both peer groups.
    """
    peer_groups = {
        "qm_z_state": [*within, *PEER_GROUP],
        "qm_z_us": [*within, "measure_id"],
    }
    return zscore_by_peers(materialize(measures_df), "value", peer_groups)


def typed_benchmarks(raw_df: DataFrame, lower_is_better: LookupValues) -> DataFrame:
    """Parse the first benchmark per state and measure, with its means sign-adjusted to match the measure values.

    The join key is skewed by state, so the result gets a broadcast hint if the raw input is small.
    """
    valid_df = drop_null_keys(
        raw_df.select("row_no", *PEER_GROUP, *BENCHMARK_STATISTICS), PEER_GROUP
    )
    deduplicated_df = parse_numbers(
        keep_first(valid_df, PEER_GROUP, ["row_no"]), BENCHMARK_STATISTICS
    )
    benchmarks_df = negate_lower_is_better(
        deduplicated_df, lower_is_better, ["state_mean", "us_mean"]
    ).drop("row_no")
    return broadcast_if_small(benchmarks_df, measure_size(valid_df).bytes)


def benchmark_zscores(measures_df: DataFrame, benchmarks_df: DataFrame) -> DataFrame:
    """Left join the output of :func:`typed_benchmarks` on state and measure to add both z-scores and ``has_benchmark``."""
    joined_df = measures_df.join(
        benchmarks_df.withColumn("_matched", F.lit(True)), list(PEER_GROUP), "left"
    )
    return joined_df.select(
        *measures_df.columns,
        zscore(F.col("value"), F.col("state_mean"), F.col("state_std")).alias(
            "qm_z_state"
        ),
        zscore(F.col("value"), F.col("us_mean"), F.col("us_std")).alias("qm_z_us"),
        F.isnotnull("_matched").alias("has_benchmark"),
    )


def composite_scores(
    zscores_df: DataFrame, keys: Sequence[str] = ("ccn",), **totals: Column
) -> DataFrame:
    """Compute the unweighted means of each facility's non-null state and national z-scores, plus any ``totals``."""
    return zscores_df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
        F.avg("qm_z_state").alias("qm_domain_z_state"),
        F.avg("qm_z_us").alias("qm_domain_z_us"),
    )


def compute_benchmarks(measures_df: DataFrame) -> DataFrame:
    """Compute each measure's state and national count, mean and sample standard deviation, in the benchmark schema."""
    materialized_df = materialize(measures_df.select(*PEER_GROUP, "value"))
    state_stats_df = group_moments(materialized_df, "value", PEER_GROUP, "state")
    national_stats_df = group_moments(materialized_df, "value", ["measure_id"], "us")
    return state_stats_df.join(national_stats_df, "measure_id").select(
        *state_stats_df.columns, *national_stats_df.columns[1:]
    )


def get_latest_rows_as_of(
    df: DataFrame, as_of_dates: Sequence[date], date_column: str
) -> DataFrame:
    """Return the latest value per facility and measure as of each date, with that date in ``date_column``.

    Rows are bucketed by the first as-of date on or after their ``period_end`` and deduplicated within each bucket. The
    few remaining rows are then forward-filled until superseded, so the full history is not copied or sorted per date.
    """
    as_of_dates = sorted(set(as_of_dates))
    parsed_df = parse_period_end(filter_valid_series_keys(df))
    bucket_exprs = (
        F.when(F.col("period_end") < start_of_day(day + timedelta(days=1)), i)
        for i, day in enumerate(as_of_dates)
    )
    candidates_df = parsed_df.select(
        *SERIES_KEY,
        F.coalesce(*bucket_exprs).alias("_from"),
        *LATEST_ORDER,
        "measure_value",
    )
    latest_df = parse_measure_value(
        keep_last(
            candidates_df.filter("_from IS NOT NULL"),
            [*SERIES_KEY, "_from"],
            LATEST_ORDER,
        )
    )
    next_bucket = F.lead("_from", default=len(as_of_dates)).over(
        Window.partitionBy(*SERIES_KEY).orderBy("_from")
    )
    effective_dates = F.slice(
        F.lit(as_of_dates), F.col("_from") + 1, F.col("_until") - F.col("_from")
    )
    return latest_df.withColumn("_until", next_bucket).select(
        F.explode(effective_dates).alias(date_column), *SERIES_KEY, "value"
    )
