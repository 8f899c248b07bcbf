"""Incrementally update benchmark quality scores from a stream of measure rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featuretable.operators.combine import LookupValues, fingerprint_tables
from featuretable.plans.measures.panel import negate_lower_is_better
from featuretable.plans.measures.scores import (
    benchmark_zscores,
    composite_scores,
    typed_benchmarks,
)
from featuretable.plans.measures.store import (
    open_latest_store,
    upsert_delivery,
    summarize_delivery,
)
from featuretable.plans.roster.cleaning import attach_state
from featuretable.runtime import materialize
from featuretable.sources.filesystem import exists, join_path, read_text, write_bytes
from featuretable.sources.segments import SegmentedTable
from featuretable.streaming.store import StreamStore

LATEST_TABLE = "latest_measures"
SCORES_TABLE = "facility_scores"
SCORES_SCHEMA = "ccn string, measure_count bigint, latest_period_end timestamp_ntz, qm_domain_z_state double, qm_domain_z_us double"


def get_scores_table(store: StreamStore) -> SegmentedTable:
    """Return the scores table, which has one row per CCN."""
    return store.table(SCORES_TABLE, SCORES_SCHEMA, ["ccn"])


def maintain_scores(
    store: StreamStore,
    measures_df: DataFrame,
    roster_df: DataFrame,
    benchmarks_df: DataFrame,
    lower_is_better: LookupValues,
) -> StreamingQuery:
    """Upsert the latest measure rows into a stored table, and rescore the facilities affected by each micro-batch.

    A newer row must retract the z-scores of the row it supersedes, which a running average cannot do. So each affected
    facility is rescored from its stored latest rows. Both steps are idempotent and safe to replay after a restart.
    If the roster, benchmarks or measure directions have changed since the last start, all facilities are rescored.
    """
    latest_table = open_latest_store(store.spark, store.folder(LATEST_TABLE).root)
    scores_table = get_scores_table(store)
    typed_benchmarks_df = typed_benchmarks(benchmarks_df, lower_is_better)

    def rescore(latest_df: DataFrame) -> None:
        zscores_df = benchmark_zscores(
            attach_state(negate_lower_is_better(latest_df, lower_is_better), roster_df),
            typed_benchmarks_df,
        )
        aggregations = {
            "measure_count": F.count("*"),
            "latest_period_end": F.max("period_end"),
        }
        scores_table.add(composite_scores(zscores_df, **aggregations))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(summarize_delivery(batch_df))
        upsert_delivery(latest_table, f"batch_{batch_id}", updates_df)
        rescore(latest_table.look_up(updates_df.select("ccn")))

    fingerprint_path = join_path(store.root, "scored_with")
    fingerprint = fingerprint_tables(
        roster_df,
        negate_lower_is_better(
            typed_benchmarks_df.withColumn("value", F.lit(1.0)), lower_is_better
        ),
    )
    if (
        not exists(store.spark, fingerprint_path)
        or read_text(store.spark, fingerprint_path) != fingerprint
    ):
        write_bytes(store.spark, fingerprint_path, b"unknown", rewrite=True)
        if latest_table.segments():
            rescore(latest_table.read())
        write_bytes(store.spark, fingerprint_path, fingerprint.encode(), rewrite=True)
    return store.start(measures_df.drop("period_start", "received_at"), process_batch)
