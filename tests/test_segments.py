"""Tests that segmented tables match a reference dict of their rows and that cost scales with the rows added."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from featuretable.cli import main
from featuretable.operators.combine import union_all
from featuretable.plans.measures.store import (
    LATEST_SCHEMA,
    open_latest_store,
    update_change_log,
    upsert_delivery,
)
from featuretable.sources import deliveries, segments
from featuretable.sources.segments import (
    MAX_SEGMENTS,
    SegmentedTable,
    list_expirable_versions,
    count_segments_to_compact,
)
from featuretable.sources.tables import TableFolder
from featuretable.sources.versions import VersionedFolder
from tests.support import assert_rows_equal, make_df, get_physical_plan, write_table

SCHEMA = "id long, note string"


def rows_written(version: str) -> int:
    return sum(
        pq.read_metadata(part).num_rows for part in Path(version).rglob("*.parquet")
    )


def test_upsert_writes_and_shuffles_only_delivered_keys(spark, tmp_path):
    def make_summary_df(step, year):
        series_df = spark.range(0, 10_000, step).selectExpr(
            "string(id) AS ccn", "'FALLS' AS measure_id", "id"
        )
        latest_exprs = [
            f"{year}D AS value",
            f"timestamp_ntz'{year}-06-30' AS period_end",
            "'mds' AS source",
            "id AS row_no",
        ]
        return series_df.selectExpr(
            "ccn", "measure_id", *latest_exprs, "1L AS rows_seen"
        )

    table = open_latest_store(spark, tmp_path)
    for step, year in [(1, 2024), (100, 2025), (200, 2023)]:
        upsert_delivery(table, str(year), make_summary_df(step, year))
    assert [rows_written(version) for version in table.store.versions()] == [
        10_000,
        100,
        50,
    ]
    expected = [
        (str(n), 2024 + (n % 100 == 0), 1 + (n % 100 == 0) + (n % 200 == 0))
        for n in range(10_000)
    ]
    stored_df = table.read()
    assert_rows_equal(stored_df.select("ccn", "value", "rows_seen"), expected)
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(stored_df)


def test_compaction_keeps_latest_row_per_key_and_old_versions_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 3)
    table = SegmentedTable(VersionedFolder(spark, tmp_path), SCHEMA, ["id"])
    rng = random.Random(0)
    assert table.read().isEmpty()
    states = [{}]
    for step, size in enumerate([200, 5, 0, 5, 5, 5, 5, 199]):
        changes = dict.fromkeys(
            [None, *rng.sample(range(200), size)] if size else [], f"step {step}"
        )
        table.add(make_df(spark, SCHEMA, changes.items()).coalesce(1))
        states.append(states[-1] | changes)
        referenced_versions = {
            str(tmp_path / Path(file).parts[-3]) for file in table.scan().inputFiles()
        }
        assert len(table.segments()) <= 3
        assert (
            set(list_expirable_versions(table.store))
            == set(table.store.versions()[:-1]) - referenced_versions
        )
    versions = table.store.versions()
    assert max(map(rows_written, versions[1:-1])) < 40
    for step in (1, 4, 6, 7):
        assert_rows_equal(table.read(versions[step]), states[step + 1].items())
    assert_rows_equal(
        table.look_up(make_df(spark, "id long", [(7,), (7,), (999,)])),
        [(7, states[-1][7])],
    )


def test_compaction_bounds_write_amplification_for_small_deliveries():
    sizes, total_written = [100_000], 0
    for _ in range(1_000):
        sizes.append(10)
        total_written += 10
        if count := count_segments_to_compact(sizes):
            sizes[-count:] = [sum(sizes[-count:])]
            total_written += sizes[-1]
        assert len(sizes) <= MAX_SEGMENTS and sizes[0] == 100_000
    assert total_written < 8 * 10_000


def test_schema_evolution_allows_new_columns(spark, tmp_path):
    table = SegmentedTable(VersionedFolder(spark, tmp_path), SCHEMA)
    table.add(make_df(spark, SCHEMA, [(1, "a")]), "first")
    for _ in range(2):
        table.add(make_df(spark, "id long, beds int", [(1, 9)]), "second")
    assert_rows_equal(table.read(), [(1, "a", None), (1, None, 9)])


def test_folder_with_unrelated_contents_is_rejected(spark, tmp_path):
    store = VersionedFolder(spark, tmp_path)
    with store.publish():
        pass
    with pytest.raises(ValueError, match="use a new folder"):
        SegmentedTable(store, SCHEMA).add(make_df(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(ValueError, match="not a store"):
        main(["expirable", "--out-dir", str(tmp_path)])


def test_backlog_is_ingested_in_bounded_batches_and_ledger_is_append_only(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "PARTS_PER_LANDING", 2)
    store = VersionedFolder(spark, tmp_path / "store")
    tables = TableFolder(spark, tmp_path)
    ingested_dfs = []
    for new_parts in ([0, 1, 2], [3], []):
        for part in new_parts:
            write_table(
                tmp_path / "penalties.parquet" / f"{part}.parquet",
                "penalties",
                [{"row_no": part}],
            )
        for delivery, extracts in deliveries.iter_pending_deliveries(
            store, tables, ["penalties"]
        ):
            with store.publish(delivery):
                ingested_dfs.append(extracts["penalties"])
    assert_rows_equal(union_all(ingested_dfs).select("row_no"), zip(range(4)))
    ledger = VersionedFolder(spark, tmp_path / "store" / "_landings")
    assert [rows_written(version) for version in ledger.versions()] == [2, 1, 1]


def test_changes_between_versions_match_reference_diff(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 2)
    table = SegmentedTable(VersionedFolder(spark, tmp_path), SCHEMA, ["id"])
    rng = random.Random(1)
    states = [{}]
    for _ in range(3):
        upserts = {
            key: rng.choice(["a", "b", None])
            for key in [None, *rng.sample(range(20), 10)]
        }
        table.add(make_df(spark, SCHEMA, upserts.items()))
        states.append(states[-1] | {key: (note,) for key, note in upserts.items()})
    versions = [None, *table.store.versions()]
    for old, new in [(0, 1), (1, 2), (2, 3), (3, 1), (3, 3)]:
        rows = ((key, states[old].get(key), states[new].get(key)) for key in states[-1])
        assert_rows_equal(
            table.changes(versions[old], versions[new]),
            [row for row in rows if row[1] != row[2]],
        )


def test_change_log_records_each_visible_change_exactly_once(spark, tmp_path):
    june = datetime(2025, 6, 30)
    july = datetime(2025, 7, 31)
    table = open_latest_store(spark, tmp_path)

    def upsert_measures(delivery_number, **values_by_ccn):
        rows = [
            (ccn, "FALLS", value, period, "mds", delivery_number, 1)
            for ccn, (value, period) in values_by_ccn.items()
        ]
        upsert_delivery(
            table, str(delivery_number), make_df(spark, LATEST_SCHEMA, rows)
        )

    assert update_change_log(table).isEmpty()
    upsert_measures(1, late=(1.0, july), resent=(1.0, june), mended=(1.0, june))
    update_change_log(table)
    upsert_measures(2, late=(2.0, june), resent=(1.0, june), mended=(None, june))
    upsert_measures(3, resent=(1.0, july))
    inserts = [(1, ccn, "new", None, 1.0) for ccn in ("late", "resent", "mended")]
    for _ in range(2):
        log_df = update_change_log(table).select(
            "delivery", "ccn", "change", "old_value", "new_value"
        )
        assert_rows_equal(
            log_df,
            [
                *inserts,
                (2, "mended", "restated", 1.0, None),
                (3, "resent", "newer", 1.0, 1.0),
            ],
        )
