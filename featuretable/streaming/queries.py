"""Streaming jobs on the Parquet tables.

Each call processes the part files that have arrived since the last call with the same ``output_dir``, at most
``files_per_batch`` per micro-batch, and returns the stored table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.operators.dedupe import keep_first
from featuretable.plans.events.citations import monthly_severity
from featuretable.plans.events.penalties import penalty_totals
from featuretable.plans.facility_key import with_required_ccn
from featuretable.plans.measures.panel import MEASURE_SOURCES, union_measure_extracts
from featuretable.plans.quality.extract_checks import count_defects_by_arrival
from featuretable.plans.roster.cleaning import BEDS, clean_listings
from featuretable.plans.roster.queries import load_facilities
from featuretable.plans.settings import RELEASE_DATE, WINDOW_MONTHS
from featuretable.runtime import materialize
from featuretable.sources.tables import TableFolder
from featuretable.streaming.ingest import ingest_files, read_ingested
from featuretable.streaming.scores import maintain_scores, get_scores_table
from featuretable.streaming.store import StreamStore


def _run_streaming_aggregate(
    table: str,
    agg_df: DataFrame,
    keys: Sequence[str],
    output_dir: str | None,
    **settings
) -> DataFrame:
    store = StreamStore(agg_df.sparkSession, output_dir)
    store.require_basis(settings)
    store.maintain(table, agg_df, keys).awaitTermination()
    return store.table(table, agg_df.schema, keys).read()


def _read_measure_stream(tables: TableFolder, files_per_batch: int | None) -> DataFrame:
    return union_measure_extracts(
        {name: tables.stream_extract(name, files_per_batch) for name in MEASURE_SOURCES}
    )


def stream_roster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each facility's first listing and listing count, regardless of arrival order."""
    tables = TableFolder(spark, data_dir)
    listings_df = with_required_ccn(
        tables.stream_extract("provider_info", files_per_batch)
    )
    selected_df = listings_df.select(
        "ccn", "row_no", "provider_name", "state", BEDS, "overall_rating"
    )
    roster_df = clean_listings(
        keep_first(selected_df, ["ccn"], ["row_no"], listings=F.count("*")),
        tables.states,
    )
    return _run_streaming_aggregate("roster", roster_df, ["ccn"], output_dir)


def stream_penalty_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Maintain the penalty count, fines and denial flag per CCN. Resuming with a different ``as_of`` is an error."""
    penalties_df = TableFolder(spark, data_dir).stream_extract(
        "penalties", files_per_batch
    )
    totals_df = penalty_totals(penalties_df, as_of, WINDOW_MONTHS)
    return _run_streaming_aggregate(
        "penalty_rollup",
        totals_df,
        ["ccn"],
        output_dir,
        as_of=as_of,
        window_months=WINDOW_MONTHS,
    )


def stream_monthly_severity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain citation severity by state and survey month, updating past months when late data arrives."""
    tables = TableFolder(spark, data_dir)
    roster_df = materialize(load_facilities(tables, ["state"]))
    severity_df = monthly_severity(
        tables.stream_extract("health_citations", files_per_batch), roster_df
    )
    return _run_streaming_aggregate(
        "monthly_severity", severity_df, ["state", "survey_month"], output_dir
    )


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count defects in measure rows by source and arrival date, to detect a broken feed before a pipeline run."""
    defect_counts_df = count_defects_by_arrival(
        _read_measure_stream(TableFolder(spark, data_dir), files_per_batch)
    )
    return _run_streaming_aggregate(
        "daily_quality", defect_counts_df, ["source", "received_date"], output_dir
    )


def stream_facility_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain benchmark quality scores per CCN as claims and assessment measures arrive."""
    tables = TableFolder(spark, data_dir)
    store = StreamStore(spark, output_dir)
    maintain_scores(
        store,
        _read_measure_stream(tables, files_per_batch),
        materialize(load_facilities(tables, ["state"])),
        tables.extract("state_us_averages"),
        tables.measures("lower_is_better"),
    ).awaitTermination()
    return get_scores_table(store).read()


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest records from incoming CSV files by kind, quarantine invalid files, and return the ledger."""
    store = StreamStore(spark, output_dir)
    ingest_files(
        store,
        TableFolder(spark, data_dir).stream_table("extract_files", files_per_batch),
    ).awaitTermination()
    return read_ingested(store, "ledger")
