"""Jobs that process the quality measures."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.functions.dates import get_quarter_ends
from featuretable.functions.expressions import with_pushdown_barrier
from featuretable.functions.numbers import clip, parse_number
from featuretable.operators.clean import parse_dates
from featuretable.operators.combine import LookupValues, flag_membership
from featuretable.operators.correlate import correlate_series
from featuretable.operators.outliers import (
    FENCE_COLUMNS,
    find_outliers,
    trim_until_stable,
    with_fences,
)
from featuretable.operators.quantiles import compute_named_quantiles
from featuretable.plans.facility_key import with_ccn
from featuretable.plans.measures.panel import (
    SOURCE_ORDER,
    MEASURE_SOURCES,
    SERIES_KEY,
    get_last_rows_by_source_order,
    get_latest_rows,
    union_measure_extracts,
    negate_lower_is_better,
    typed_measures,
    parse_measure_value,
)
from featuretable.plans.measures.scores import (
    benchmark_zscores,
    compute_benchmarks,
    composite_scores,
    get_latest_rows_as_of,
    peer_zscores,
    typed_benchmarks,
)
from featuretable.plans.measures.store import (
    open_latest_store,
    update_change_log,
    upsert_delivery,
    summarize_delivery,
)
from featuretable.plans.roster.cleaning import attach_state
from featuretable.plans.roster.queries import load_facilities
from featuretable.plans.settings import RELEASE_DATE
from featuretable.runtime import materialize, materialize_table
from featuretable.sources.deliveries import iter_pending_deliveries
from featuretable.sources.segments import SegmentedTable
from featuretable.sources.sinks import publish
from featuretable.sources.tables import TableFolder

# Start dates of the release's incremental measure deliveries.
DELIVERY_DATES = (date(2025, 1, 1), date(2025, 7, 1))


def load_measure_rows(tables: TableFolder) -> DataFrame:
    """Load and union both measure extracts."""
    return union_measure_extracts(tables.extracts(MEASURE_SOURCES))


def _load_latest_with_state(
    tables: TableFolder, lower_is_better: LookupValues
) -> DataFrame:
    latest_df = negate_lower_is_better(
        get_latest_rows(load_measure_rows(tables)), lower_is_better
    )
    return attach_state(latest_df, load_facilities(tables, ["state"])).select(
        *SERIES_KEY, "state", "value"
    )


def _parse_non_null_values(df: DataFrame) -> DataFrame:
    parsed_df = df.filter("measure_id IS NOT NULL").withColumn(
        "value", with_pushdown_barrier(parse_number("measure_value"))
    )
    return parsed_df.filter("value IS NOT NULL")


def measures_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse both measure extracts into one long table, sign-adjusted so that higher is better, and publish it as CSV."""
    tables = TableFolder(spark, data_dir)
    measures_df = materialize_table(
        negate_lower_is_better(
            typed_measures(load_measure_rows(tables)),
            tables.measures("lower_is_better"),
        )
    )
    publish({"clean_qm_long": measures_df}, output_dir)
    return measures_df


def latest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest period per facility and measure. Ties prefer MDS assessments over claims, then the later row."""
    tables = TableFolder(spark, data_dir)
    latest_df = parse_dates(
        get_latest_rows(load_measure_rows(tables), carry=["period_start"]),
        ["period_start"],
    )
    return negate_lower_is_better(latest_df, tables.measures("lower_is_better"))


def last_listed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last row in source order per facility and measure, for deliveries with missing or unreliable periods."""
    return get_last_rows_by_source_order(
        load_measure_rows(TableFolder(spark, data_dir))
    )


def _sync_latest_store(
    tables: TableFolder, output_dir: str | None, delivery_dates: Sequence[date]
) -> SegmentedTable:
    latest_table = open_latest_store(tables.spark, output_dir)
    for delivery_name, extracts in iter_pending_deliveries(
        latest_table.store, tables, MEASURE_SOURCES, delivery_dates
    ):
        upsert_delivery(
            latest_table,
            delivery_name,
            summarize_delivery(union_measure_extracts(extracts)),
        )
    return latest_table


def latest_measures_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dates: Sequence[date] = DELIVERY_DATES,
) -> DataFrame:
    """Upsert the part files that arrived since the last run into the latest-values table, and return it sign-adjusted.

    New rows are split into batches at ``delivery_dates`` and merged one batch at a time.
    """
    tables = TableFolder(spark, data_dir)
    return negate_lower_is_better(
        _sync_latest_store(tables, output_dir, delivery_dates).read(),
        tables.measures("lower_is_better"),
    )


def latest_measure_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dates: Sequence[date] = DELIVERY_DATES,
) -> DataFrame:
    """Return a change log of the sign-adjusted latest values each delivery added, advanced or restated, for replication.

    New part files are upserted as in :func:`latest_measures_upsert`, and the two jobs can share one ``output_dir``.
    """
    tables = TableFolder(spark, data_dir)
    changes_df = update_change_log(
        _sync_latest_store(tables, output_dir, delivery_dates)
    )
    return negate_lower_is_better(
        changes_df, tables.measures("lower_is_better"), ["old_value", "new_value"]
    )


def measure_zscores_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-scores of each latest value against its state and national peers."""
    tables = TableFolder(spark, data_dir)
    return peer_zscores(
        _load_latest_with_state(tables, tables.measures("lower_is_better"))
    )


def measure_zscores_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-scores of each latest value against its published benchmark, and flag rows without one."""
    tables = TableFolder(spark, data_dir)
    lower_is_better = tables.measures("lower_is_better")
    benchmarks_df = typed_benchmarks(
        tables.extract("state_us_averages"), lower_is_better
    )
    return benchmark_zscores(
        _load_latest_with_state(tables, lower_is_better), benchmarks_df
    )


def facility_scores_peer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average each facility's peer z-scores into state and national quality scores, and publish them as CSV."""
    scores_df = materialize(composite_scores(measure_zscores_peer(spark, data_dir)))
    publish({"clean_qm_facility_zscores": scores_df}, output_dir)
    return scores_df


def facility_scores_benchmark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average each facility's benchmark z-scores into state and national quality scores, and publish them as CSV."""
    scores_df = materialize(
        composite_scores(measure_zscores_benchmark(spark, data_dir))
    )
    publish({"clean_qm_facility_zscores": scores_df}, output_dir)
    return scores_df


def score_history(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE, quarters: int = 8
) -> DataFrame:
    """Compute each facility's peer scores for the last completed quarters, forward-filling its latest known values."""
    tables = TableFolder(spark, data_dir)
    quarter_ends = get_quarter_ends(as_of - timedelta(days=1), quarters)
    latest_df = get_latest_rows_as_of(
        load_measure_rows(tables), quarter_ends, "quarter_end"
    )
    with_state_df = attach_state(
        negate_lower_is_better(latest_df, tables.measures("lower_is_better")),
        load_facilities(tables, ["state"]),
    )
    zscores_df = peer_zscores(with_state_df, within=["quarter_end"])
    return composite_scores(
        zscores_df, ["quarter_end", "ccn"], measure_count=F.count("value")
    )


def rebuild_benchmarks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the current state and national statistics as a CSV benchmark file that later runs can score against."""
    benchmarks_df = materialize(
        compute_benchmarks(
            _load_latest_with_state(TableFolder(spark, data_dir), lower_is_better=())
        )
    )
    publish({"benchmarks": benchmarks_df}, output_dir)
    return benchmarks_df


def clip_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag proportions outside [0, 1], and clip them only where the measure dictionary confirms those bounds."""
    tables = TableFolder(spark, data_dir)
    df = flag_membership(
        load_measure_rows(tables),
        "measure_id",
        tables.measures("unit = 'proportion'"),
        "is_proportion",
    )
    df = flag_membership(
        df.filter("is_proportion"),
        "measure_id",
        tables.measures("bounds_confirmed"),
        "is_confirmed",
    )
    value = F.col("value")
    is_confirmed = F.col("is_confirmed")
    return parse_measure_value(with_ccn(df)).select(
        *SOURCE_ORDER,
        *SERIES_KEY,
        value,
        F.coalesce(~value.between(0, 1), F.lit(False)).alias("out_of_range"),
        F.when(is_confirmed, clip(value, 0.0, 1.0))
        .otherwise(value)
        .alias("clipped_value"),
    )


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in the full history that fall outside their measure's exact IQR fences."""
    values_df = _parse_non_null_values(load_measure_rows(TableFolder(spark, data_dir)))
    materialized_df = materialize_table(
        values_df.select(*SOURCE_ORDER, "provider_number", "measure_id", "value")
    )
    outliers_df = find_outliers(materialized_df, "value", ["measure_id"])
    return with_ccn(outliers_df).select(
        *SOURCE_ORDER, *SERIES_KEY, "value", *FENCE_COLUMNS
    )


def approx_measure_fences(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate each measure's quartiles and IQR fences over its full history in one pass, with rank error ``1 / accuracy``."""
    values_df = _parse_non_null_values(load_measure_rows(TableFolder(spark, data_dir)))
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    value_count = F.count("*").alias("value_count")
    return with_fences(
        compute_named_quantiles(
            values_df,
            "value",
            quartiles,
            ["measure_id"],
            accuracy=accuracy,
            also=[value_count],
        )
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove outliers from each measure's latest values to get a robust mean and standard deviation."""
    return trim_until_stable(
        get_latest_rows(load_measure_rows(TableFolder(spark, data_dir))),
        "value",
        ["measure_id"],
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the dictionary's measures across facilities to find redundant ones that the unweighted score double-counts."""
    tables = TableFolder(spark, data_dir)
    known_measures_df = flag_membership(
        load_measure_rows(tables), "measure_id", tables.measures(), "is_listed"
    ).filter("is_listed")
    latest_df = negate_lower_is_better(
        get_latest_rows(known_measures_df), tables.measures("lower_is_better")
    )
    correlations_df = correlate_series(latest_df, ["ccn"], "measure_id", "value")
    return correlations_df.withColumnsRenamed(
        {"feature_a": "measure_a", "feature_b": "measure_b"}
    )
