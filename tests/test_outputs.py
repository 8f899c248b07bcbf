"""Tests that outputs at fixed paths hold the rows of a single run, regardless of where a run is interrupted."""

import json
from itertools import count
from pathlib import Path

import pytest

from featuretable.cli import main
from featuretable.sources import outputs
from featuretable.sources.csv_files import write_csv
from featuretable.sources.filesystem import move_file, read_text, write_text
from featuretable.sources.outputs import OutputFolder
from tests.support import read_folder_contents, read_csv_folder


def publish(spark, root, note, **part_counts):
    """Publish a report and tables with the given part file counts. Each part has one record containing ``note``."""
    with OutputFolder(spark, root).publish() as folder:
        Path(folder, "report.txt").write_text(note)
        for table, part_count in part_counts.items():
            Path(folder, table).mkdir()
            for part_index in range(part_count):
                Path(folder, table, f"part-{part_index}-{note}.csv").write_text(
                    f"note\n{note}\n"
                )


def read_outputs(root):
    tables = (
        path
        for path in root.iterdir()
        if path.is_dir() and not path.name.startswith("_")
    )
    notes = {
        table.name: [record["note"] for record in read_csv_folder(table)]
        for table in tables
    }
    return (root / "report.txt").read_text(), {
        table: rows for table, rows in notes.items() if rows
    }


def test_reruns_overwrite_previous_outputs(spark, tmp_path):
    for note in ("first", "second", "third"):
        publish(spark, tmp_path, note, gold=2)
    assert read_folder_contents(tmp_path).keys() == {
        "_outputs.json",
        "report.txt",
        "gold/part-00000.csv",
        "gold/part-00001.csv",
    }
    assert read_outputs(tmp_path) == ("third", {"gold": ["third"] * 2})
    assert not list((tmp_path / "_staging").iterdir())
    manifest = json.loads((tmp_path / "_outputs.json").read_text())
    assert manifest == {
        "run": 3,
        "complete": True,
        "tables": {"gold": 2},
        "files": ["report.txt"],
    }


def test_smaller_rerun_leaves_no_stale_rows_or_columns(spark, tmp_path):
    publish(spark, tmp_path, "first", gold=3, penalties=1)
    with OutputFolder(spark, tmp_path).publish() as folder:
        write_csv(spark.range(0, 2, 1, 1), f"{folder}/gold")
    gold_df = spark.read.csv(str(tmp_path / "gold"), header=True, enforceSchema=False)
    assert sorted(row.id for row in gold_df.collect()) == ["0", "1"]
    files = read_folder_contents(tmp_path)
    assert (files["gold/part-00002.csv"], files["penalties/part-00000.csv"]) == (
        b"id\n",
        b"note\n",
    )
    assert files["report.txt"] == b""


def test_commit_interrupted_at_any_step_recovers_to_complete_run(
    spark, tmp_path, monkeypatch
):
    old_outputs = ("old", {"gold": ["old"] * 2, "penalties": ["old"]})
    new_outputs = ("new", {"gold": ["new"], "surveys": ["new"] * 2})
    recovery_outcomes = []
    for max_moves in count():
        root, move_counter = tmp_path / str(max_moves), count()
        publish(spark, root, "old", gold=2, penalties=1)

        def move_or_interrupt(*args):
            if next(move_counter) >= max_moves:
                raise KeyboardInterrupt
            move_file(*args)

        with monkeypatch.context() as patch:
            patch.setattr(outputs, "move_file", move_or_interrupt)
            try:
                publish(spark, root, "new", gold=1, surveys=2)
                break
            except KeyboardInterrupt:
                commit_started = not OutputFolder(spark, root).record().complete
        assert commit_started or read_outputs(root) == old_outputs
        if max_moves % 2:
            main(["recover", "--out-dir", str(root)])
            assert read_outputs(root) == (
                new_outputs if commit_started else old_outputs
            )
            recovery_outcomes.append(commit_started)
        publish(spark, root, "last", gold=1, surveys=2)
        assert read_outputs(root) == (
            "last",
            {"gold": ["last"], "surveys": ["last"] * 2},
        )
        assert not list((root / "_staging").iterdir())
    assert set(recovery_outcomes) == {False, True}


@pytest.mark.parametrize("foreign", ["surveys/mine.csv", "gold/part-00001.csv"])
def test_unmanaged_files_are_never_overwritten(spark, tmp_path, foreign):
    publish(spark, tmp_path, "first", gold=1)
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("mine")
    files_before = read_folder_contents(tmp_path)
    with pytest.raises(FileExistsError, match="not an output of this library"):
        publish(spark, tmp_path, "second", gold=2, surveys=1)
    assert {
        path: content
        for path, content in read_folder_contents(tmp_path).items()
        if "_staging" not in path
    } == files_before
    publish(spark, tmp_path, "third", gold=1)
    assert (tmp_path / foreign).read_text() == "mine"


def test_externally_moved_table_is_dropped_from_manifest(spark, tmp_path):
    publish(spark, tmp_path / "out", "first", gold=1, penalties=2)
    (tmp_path / "out" / "penalties").rename(tmp_path / "archived")
    publish(spark, tmp_path / "out", "second", gold=1)
    assert OutputFolder(spark, tmp_path / "out").record().tables == {"gold": 1}
    assert not (tmp_path / "out" / "penalties").exists()


def test_orphaned_staging_files_are_ignored_with_warning(spark, tmp_path):
    orphaned_dir = tmp_path / "_staging" / "run-killed" / "gold"
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / "part-0.csv").write_text("note\nkilled\n")
    with pytest.warns(UserWarning, match="run-killed"):
        publish(spark, tmp_path, "next", gold=1)
    assert (
        read_outputs(tmp_path) == ("next", {"gold": ["next"]}) and orphaned_dir.exists()
    )


def test_output_name_conflict_raises_before_run_starts(spark, tmp_path):
    (tmp_path / "report.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="report.txt"), OutputFolder(
        spark, tmp_path
    ).publish(["report.txt"]):
        pytest.fail("The run was started.")


def test_move_file_overwrites_target_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.outputs.link./data", tmp_path.as_uri()
    )
    for name in ("old", "new"):
        write_text(spark, f"viewfs://outputs/data/{name}", name)
    move_file(spark, "viewfs://outputs/data/new", "viewfs://outputs/data/old")
    assert read_text(spark, "viewfs://outputs/data/old") == "new"
    assert read_folder_contents(tmp_path).keys() == {"old"}


def collect_snapshot_notes(snapshot):
    run_number, tables = snapshot
    return run_number, {
        name: [row.note for row in df.collect()] for name, df in tables.items()
    }


def test_snapshot_of_interrupted_commit_is_consistent_and_read_only(
    spark, tmp_path, monkeypatch
):
    def interrupt_on_second_part(spark, source, target):
        if target.endswith("gold/part-00001.csv"):
            raise InterruptedError
        move_file(spark, source, target)

    publish(spark, tmp_path, "first", gold=3, penalties=1)
    monkeypatch.setattr(outputs, "move_file", interrupt_on_second_part)
    with pytest.raises(InterruptedError):
        publish(spark, tmp_path, "second", gold=2)
    assert read_outputs(tmp_path)[1] == {"gold": ["second", "first"]}
    files_before = read_folder_contents(tmp_path)
    folder = OutputFolder(spark, tmp_path)
    assert collect_snapshot_notes(folder.snapshot(["gold", "penalties"])) == (
        2,
        {"gold": ["second"] * 2, "penalties": []},
    )
    assert read_folder_contents(tmp_path) == files_before
    with pytest.raises(FileNotFoundError, match="citations"):
        folder.snapshot(["citations"])


def test_snapshot_retries_when_run_commits_between_table_reads(
    spark, tmp_path, monkeypatch
):
    pending_notes = ["third", "second"]
    original_read_parts = outputs.read_csv_parts

    def read_with_concurrent_commit(spark, files):
        if "penalties" in files[0] and pending_notes:
            publish(spark, tmp_path, pending_notes.pop(), gold=1, penalties=1)
        return original_read_parts(spark, files)

    publish(spark, tmp_path, "first", gold=1, penalties=1)
    monkeypatch.setattr(outputs, "read_csv_parts", read_with_concurrent_commit)
    with pytest.raises(TimeoutError):
        OutputFolder(spark, tmp_path).snapshot(["gold", "penalties"], attempts=1)
    snapshot = OutputFolder(spark, tmp_path).snapshot(["gold", "penalties"])
    publish(spark, tmp_path, "fourth", gold=1)
    assert collect_snapshot_notes(snapshot) == (
        3,
        {"gold": ["third"], "penalties": ["third"]},
    )
