"""Tests for reading and writing files. All malformed input here is synthetic."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from featuretable.runtime import (
    collect_lookup,
    materialize,
    materialize_table,
    get_shared_dir,
)
from featuretable.sources import versions
from featuretable.sources.archive import parse_files, read_cells, read_named_records
from featuretable.sources.csv_files import find_long_records, read_csv_text, write_csv
from featuretable.sources.directions import read_lower_is_better
from featuretable.sources.versions import VersionedFolder
from tests.support import assert_rows_equal, make_df, read_csv_folder

EDGE_CASE_CELLS = [
    "001",
    'say "hi", ok',
    '"',
    '""',
    "two\nlines",
    "windows\r\nlines",
    "old\rmac",
    "\nleading",
    "ends in \\",
    '\\"',
    "  padded ",
    " NA",
    "#1",
    "\N{HOUSE WITH GARDEN}",
    "x" * 100_000,
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(cell, str(i)) for i, cell in enumerate(EDGE_CASE_CELLS)]
    write_csv(
        make_df(spark, "`Free Text` string, n string", [*rows, ("NA", "last")]),
        tmp_path / "table",
    )
    df = read_csv_text(spark, tmp_path / "table")
    assert df.columns == ["free_text", "n"]
    assert_rows_equal(df, [*rows, (None, "last")])
    raw_values = [record["Free Text"] for record in read_csv_folder(tmp_path / "table")]
    assert sorted(raw_values) == sorted([*EDGE_CASE_CELLS, "NA"])


def test_timestamps_are_written_in_parseable_format(spark, tmp_path):
    write_csv(
        make_df(spark, "seen timestamp_ntz", [(datetime(2024, 9, 8),)]),
        tmp_path / "table",
    )
    assert read_csv_folder(tmp_path / "table") == [{"seen": "2024-09-08 00:00:00"}]


def test_bom_and_crlf_line_endings_are_stripped(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '"Amount, USD",,No.\r\n1,2,"a\nb"\r\n\r\n3\r\n'.encode("utf-8-sig")
    )
    df = read_csv_text(spark, tmp_path / "a.csv")
    assert_rows_equal(df.select("amount_usd", "no"), [("1", "a\nb"), ("3", None)])


@pytest.fixture
def splitting(spark):
    """Return a session that reads splittable files in 1 KiB partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1024)
    return session


PLAIN_NOTES = {
    "plain": "plain",
    '"a, b"': "a, b",
    '5" pipe': '5" pipe',
    '5"': '5"',
    "": None,
}
MULTILINE_NOTES = {
    '"two\nlines, ""quoted"""': 'two\nlines, "quoted"',
    '"\n\n"': "\n\n",
    '"looks like\n1,""a"",record\n"""': 'looks like\n1,"a",record\n"',
}


@pytest.mark.parametrize("single_line", [True, False])
@pytest.mark.parametrize("ending", ["\n", "\r\n\r\n"])
def test_row_order_is_preserved_across_files_and_splits(
    splitting, tmp_path, single_line, ending
):
    rng = random.Random(0)
    notes = PLAIN_NOTES if single_line else PLAIN_NOTES | MULTILINE_NOTES
    rows = [(str(i), *rng.choices(list(notes), k=2)) for i in range(900)]
    for part, records in enumerate([rows[:300], rows[300:]]):
        text = ending.join(
            ",".join(record) for record in [("n", "First", '"Second"'), *records]
        )
        (tmp_path / f"part-{part}.csv").write_bytes(text.encode("utf-8-sig"))
    df = read_csv_text(splitting, tmp_path, ordered=True, single_line=single_line)
    actual_rows = df.repartition(5).orderBy("row_no").collect()
    assert [(row.n, row.first, row.second) for row in actual_rows] == [
        (n, notes[a], notes[b]) for n, a, b in rows
    ]
    assert len({row.row_no.block for row in actual_rows}) > 5


@pytest.mark.parametrize("block_bytes", [150, 4000])
def test_split_read_of_large_multiline_file_matches_unsplit_read(
    spark, splitting, tmp_path, block_bytes
):
    splitting.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    splitting.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(block_bytes)
    path = tmp_path / "a.csv"
    edge_cases = [
        '"a\r\nb"',
        " ",
        "#é",
        "a\uffffb",
        '"\ufffe1\uffff\n"',
        '""',
        '",\n,"',
        '"' + "long\n" * 70 + '"',
    ]
    notes = [*PLAIN_NOTES, *MULTILINE_NOTES, *edge_cases]
    text = '\n"A\nb",c,d\n'
    while len(text) < 30 * block_bytes:
        text += ",".join(rng.choices(notes, k=rng.randrange(5))) + rng.choice(
            ["\n", "\r\n"]
        )
    path.write_bytes(text.encode() + b'\xff,"\xfe\n"')
    split_rows, unsplit_rows = (
        sorted(
            read_csv_text(session, path, ordered=True, skip_long=True).collect(),
            key=lambda row: row.row_no,
        )
        for session in (splitting, spark)
    )
    assert [row[:3] for row in split_rows] == [row[:3] for row in unsplit_rows]
    assert len({row.row_no for row in split_rows}) == len(split_rows)
    assert len({row.row_no.block for row in split_rows}) > 10
    assert_rows_equal(
        find_long_records(splitting, path), find_long_records(spark, path).collect()
    )


def test_split_read_handles_wide_files(splitting, tmp_path):
    rows = [
        [f"{row_index}\n{col_index}" for col_index in range(40)]
        for row_index in range(30)
    ]
    records = [
        ",".join(f"Cell {col_index}" for col_index in range(40)),
        *('"' + '","'.join(row) + '"' for row in rows),
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    assert_rows_equal(materialize(read_csv_text(splitting, tmp_path)), rows)


def test_header_mismatch_between_large_part_files_raises(splitting, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n" + '1,"2\n"\n' * 300)
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="another header"):
        read_csv_text(splitting, tmp_path).collect()


@pytest.mark.parametrize("single_line", [True, False])
@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"name,beds\r\nA,10\nB,20\r\nC,30\n", [("A", "10"), ("B", "20"), ("C", "30")]),
        (
            b'name,beds\nA,10\r\nB,"20"\r\nC\r\nD,\r\nE,NA\r\n',
            [("A", "10"), ("B", "20"), *zip("CDE", [None] * 3)],
        ),
        (b"name,beds\n   \nA,10\n \r\n\r\n,\n", [("A", "10"), (None, None)]),
        (
            b'name,beds\n"The "Best" Home",10\r\nB,20\n',
            [('"The "Best" Home"', "10"), ("B", "20")],
        ),
    ],
    ids=["lf_after_crlf", "crlf_after_lf", "blank_lines", "stray_quotes"],
)
def test_irregular_csv_parses_identically_in_single_line_and_multiline_modes(
    spark, tmp_path, content, expected, single_line
):
    (tmp_path / "a.csv").write_bytes(content)
    assert_rows_equal(
        read_csv_text(spark, tmp_path / "a.csv", single_line=single_line).select(
            "name", "beds"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (b'name,beds\r"A\nB",10\rC,20\r', "bare carriage return"),
        (b"\r\nname,beds\r\nA,10\r\n", "must begin with its header"),
        (b'row_no,name\n1,A\n"1,000",B\n', "not a whole number: 1,000"),
        (b"row_no,name\n,A\n", "not a whole number"),
    ],
)
def test_malformed_csv_raises(spark, tmp_path, content, message):
    (tmp_path / "a.csv").write_bytes(content)
    with pytest.raises(Exception, match=message):
        read_csv_text(spark, tmp_path / "a.csv", ordered=True).collect()


def test_quoted_carriage_return_is_preserved(splitting, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'x,y\n1,"old\rmac"\n')
    assert_rows_equal(read_csv_text(splitting, tmp_path / "a.csv"), [("1", "old\rmac")])


def test_field_can_span_multiple_blocks(splitting, tmp_path):
    long_text = "a line, of text\n" * 500
    (tmp_path / "a.csv").write_text(
        f'\n"Long\nText",n\n"{long_text}",1\nshort,2\n"{long_text}"\n'
    )
    assert_rows_equal(
        read_csv_text(splitting, tmp_path / "a.csv"),
        [(long_text, "1"), ("short", "2"), (long_text, None)],
    )


@pytest.mark.parametrize("session", ["spark", "splitting"])
def test_header_mismatch_between_part_files_raises(request, tmp_path, session):
    (tmp_path / "a.csv").write_text('x,y\n1,"2\n"\n')
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv_text(request.getfixturevalue(session), tmp_path).collect()


def test_archive_statuses_and_cells(spark):
    contents = [
        None,
        "\r\n\n",
        "A b,a_B\n1,2,3",
        "a\n1,2",
        "a,b",
        'A,b\n"1,2",NA\n\n 007\n',
    ]
    rows = [(file_id, "any", content) for file_id, content in enumerate(contents)]
    files_df = parse_files(
        make_df(spark, "file_id bigint, kind string, content string", rows)
    )
    statuses = [
        "no_header",
        "no_header",
        "name_collision",
        "long_record",
        "loaded",
        "loaded",
    ]
    assert_rows_equal(files_df.select("file_id", "status"), enumerate(statuses))
    cells_df = read_cells(files_df).select("record_no", "column_name", "cell")
    assert_rows_equal(
        cells_df, [(1, "a", "1,2"), (1, "b", None), (2, "a", " 007"), (2, "b", None)]
    )
    assert [row.cells for row in read_named_records(files_df).collect()] == [
        {"a": "1,2", "b": None},
        {"a": " 007", "b": None},
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("lower_is_better:\n  - FALLS\n  - 001\n  - NO\n", ["FALLS", "001", "NO"]),
        ("", []),
        ("lower_is_better:\n", []),
    ],
)
def test_direction_ids_are_read_without_type_coercion(spark, tmp_path, text, expected):
    (tmp_path / "directions.yaml").write_text(text)
    assert read_lower_is_better(spark, tmp_path / "directions.yaml") == expected


def test_missing_or_invalid_direction_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lower_is_better(spark, tmp_path / "directions.yaml")
    (tmp_path / "directions.yaml").write_text("lower_is_better: FALLS")
    with pytest.raises(ValueError, match="list of measure ids"):
        read_lower_is_better(spark, tmp_path / "directions.yaml")


def test_interrupted_publish_is_not_visible_to_readers(spark, tmp_path):
    store = VersionedFolder(spark, tmp_path)
    assert store.current() is None and store.read("t") is None
    with store.publish("2025-07/a") as folder:
        spark.range(1).write.parquet(f"{folder}/t")
    with pytest.raises(KeyboardInterrupt), store.publish("second") as folder:
        spark.range(2).write.parquet(f"{folder}/t")
        raise KeyboardInterrupt
    assert (
        store.read("t").count(),
        store.includes("2025-07/a"),
        store.includes("second"),
    ) == (1, True, False)
    with store.publish("second") as folder:
        spark.range(3).write.parquet(f"{folder}/t")
    assert (
        store.read("t").count(),
        store.includes("second"),
        len(store.versions()),
    ) == (3, True, 2)


def test_pointer_file_resolves_current_version_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    store = VersionedFolder(spark, tmp_path)
    for delivery in ("a", "..", "c"):
        with store.publish(delivery):
            monkeypatch.setattr(versions, "list_names", None)
    assert (tmp_path / "CURRENT").read_text() == "00000003"
    versions.write_bytes(spark, tmp_path / "CURRENT", b"00000001", rewrite=True)
    assert (store.current(), store.includes(".."), store.includes("d")) == (
        str(tmp_path / "00000003"),
        True,
        False,
    )


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert materialized_df.count() == 3 and get_shared_dir(spark) == str(checkpoint_dir)


def test_materialized_single_partition_table_is_read_as_multiple_partitions(splitting):
    splitting.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    materialized_df = materialize_table(
        splitting.range(0, 5_000_000, numPartitions=1).selectExpr(
            "xxhash64(id) AS noise"
        )
    )
    assert materialized_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_oversized_lookup_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 codes"):
        collect_lookup(spark.range(3), "codes", max_rows=2)
