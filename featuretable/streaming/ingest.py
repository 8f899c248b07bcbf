"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from featuretable.plans.facility_key import with_ccn
from featuretable.plans.layouts import KEY_ROLE
from featuretable.sources.archive import (
    STATUS_LOADED,
    parse_files,
    read_named_records,
    repartition_large_files,
    filter_invalid_files,
)
from featuretable.sources.filesystem import join_path
from featuretable.sources.segments import SegmentedTable
from featuretable.streaming.store import StreamStore

_BATCHES_DIR = "batches"

INGESTED_SCHEMAS = {
    "records": "file_id bigint, record_no int, ccn string, cells map<string, string>, kind string",
    "quarantine": "file_id bigint, kind string, file_name string, content string, status string",
    "ledger": "file_id bigint, kind string, status string, record_count bigint, keyed_records bigint",
}


def _table(store: StreamStore, name: str) -> SegmentedTable:
    partition_by = "kind" if name == "records" else None
    return SegmentedTable(
        store.folder(_BATCHES_DIR),
        INGESTED_SCHEMAS[name],
        partition_by=partition_by,
        name=name,
    )


def _stage_files(store: StreamStore, files_df: DataFrame, version_dir: str) -> None:
    records_df = with_ccn(
        read_named_records(repartition_large_files(files_df), [KEY_ROLE])
    )
    _table(store, "records").stage(
        version_dir, records_df.select("file_id", "record_no", "ccn", "cells", "kind")
    )
    staged_df = files_df.sparkSession.read.schema(INGESTED_SCHEMAS["records"]).parquet(
        join_path(version_dir, "records")
    )
    counts_df = staged_df.groupBy("file_id").agg(
        F.count("*").alias("record_count"), F.count("ccn").alias("keyed_records")
    )
    ledger_df = (
        files_df.select("file_id", "kind", "status")
        .join(counts_df, "file_id", "left")
        .fillna(0)
    )
    _table(store, "ledger").stage(version_dir, ledger_df)
    _table(store, "quarantine").stage(
        version_dir,
        filter_invalid_files(files_df).to(
            StructType.fromDDL(INGESTED_SCHEMAS["quarantine"])
        ),
    )


def ingest_files(store: StreamStore, file_stream: DataFrame) -> StreamingQuery:
    """Append records from valid files, partitioned by kind, quarantine invalid files, and log every file in a ledger.

    The three outputs of a micro-batch are published atomically and idempotently, so each file is loaded exactly once.
    """
    batch_store = store.folder(_BATCHES_DIR)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        delivery = f"batch_{batch_id}"
        if batch_store.includes(delivery):
            return
        files_df.persist()
        try:
            with batch_store.publish(delivery) as version_dir:
                _stage_files(store, files_df, version_dir)
        finally:
            files_df.unpersist()

    content_if_invalid = F.when(F.col("status") != STATUS_LOADED, F.col("content"))
    return store.start(
        parse_files(file_stream).withColumn("content", content_if_invalid),
        process_batch,
    )


def read_ingested(store: StreamStore, table: str) -> DataFrame:
    """Read the ``ledger`` or ``quarantine`` table across all published batches."""
    return _table(store, table).read()


def read_ingested_records(store: StreamStore, kind: str) -> DataFrame:
    """Read all records ingested from files of the given kind."""
    return (
        _table(store, "records")
        .scan(partitions=lambda partition: partition == kind)
        .drop("kind")
    )
