"""End-to-end Gold pipeline tests on a synthetic delivery small enough to verify by hand."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from featuretable.cli import main
from featuretable.operators.changes import diff_cells
from featuretable.plans.gold import refresh, run
from featuretable.plans.gold.features import (
    MissingRosterError,
    assemble_extracts,
    build_gold,
)
from featuretable.plans.gold.frozen import (
    apply_preprocessing,
    fit_and_store_preprocessing,
)
from featuretable.plans.layouts import LAYOUTS
from featuretable.plans.settings import IMPUTED_FEATURES, Settings
from featuretable.runtime import materialize
from featuretable.sources.csv_damage import MalformedFileError
from featuretable.sources.versions import VersionedFolder
from tests.support import (
    assert_rows_equal,
    read_folder_contents,
    make_df,
    read_csv_folder,
)

SETTINGS = Settings(date(2025, 9, 30), rare_cutoff=2, lower_is_better=["READMIT"])

DELIVERY = {
    "provider_info": """CMS Certification Number (CCN),State,Number of Certified Beds,Ownership Type,County,Remark
1,al,100,for profit,Adams,"a ""note"",
on two lines"
2,AL,50,Government - State,Adams
3,AL,,non profit,Baker
4,TX,0,For profit - Corporation,
5,ZZ,"1,000",,Adams
000001,TX,999,non profit,Clark
pending,TX,1,,
""",
    "penalties": """ccn,Penalty Date,Penalty Type,Fine Amount,Payment Denial
1,2022-10-16,Fine,"$1,000.50",N
1,2022-10-15,Fine,999,Y
1,,Fine,200,n
2,1/1/2025,Denial,,yes
""",
    "health_citations": """ccn,Survey Type,Survey Date,Scope Severity Code
1,Standard,2025-01-01,D
1,Standard,2024-01-01,j
1,Standard,2019-01-01,L
2,Standard,2025-01-01,G
2,Standard,2025-02-01,
4,Standard,2025-01-01,L
""",
    "survey_dates": "ccn,health_survey_date\n1,2024-09-30\n1,2025-09-20\n2,2025-08-31\n",
    "survey_summary": "ccn,complaint_count\n",
    "vbp_performance": "ccn,incentive_multiplier\n1,0.98\n1,1.50\n4,1.02\n",
    "qm_claims": """ccn,measure_id,value,period_start_date,period_end_date
1,READMIT,10%,2025-01-01,2025-06-30
1,READMIT,99,2024-01-01,2024-12-31
2,READMIT,20,2025-01-01,2025-06-30
2,READMIT,99,,
3,READMIT,99,2025-01-01,2025-06-30
""",
    "qm_mds": "row_no,ccn,measure_id,value,period_end\n1,3,READMIT,30,2025-06-30\n2,4,READMIT,20,2025-06-30\n",
}

EXPECTED_GOLD = {
    "ccn": ["000001", "000002", "000003", "000004", "000005"],
    "state": ["AL", "AL", "AL", "TX", "Unknown"],
    "number_of_certified_beds": [100, 50, 75, 0, 1000],
    "ownership_type": [
        "For-Profit",
        "Government",
        "Non-Profit",
        "For Profit - Corporation",
        "Unknown",
    ],
    "county": ["Adams", "Adams", "Other", "Unknown", "Adams"],
    "penalty_events_36mo": [2, 1, 1.5, 1.5, 1.5],
    "total_fines_usd_36mo": [1200.5, 0, 600.25, 600.25, 600.25],
    "had_any_payment_denial": [0, 1, None, None, None],
    "last_health_survey_date": [
        datetime(2025, 9, 20),
        datetime(2025, 8, 31),
        None,
        None,
        None,
    ],
    "days_since_last_health_survey": [10, 30, 20, 20, 20],
    "severity_rate_per_100_beds": [10, 8, 9, 9, 9],
    "vbp_incentive_multiplier": [0.98, 0.98, 0.98, 1.02, 0.98],
    "qm_domain_z_state": [1, 0, -1, 0, 0],
    "qm_domain_z_us": [1.5**0.5, 0, -(1.5**0.5), 0, 0],
    "number_of_certified_beds_was_missing": [0, 0, 1, 0, 0],
    "penalty_events_36mo_was_missing": [0, 0, 1, 1, 1],
    "total_fines_usd_36mo_was_missing": [0, 0, 1, 1, 1],
    "days_since_last_health_survey_was_missing": [0, 0, 1, 1, 1],
    "severity_rate_per_100_beds_was_missing": [0, 0, 1, 1, 1],
    "vbp_incentive_multiplier_was_missing": [0, 1, 1, 0, 1],
    "qm_domain_z_state_was_missing": [0, 0, 0, 1, 1],
    "qm_domain_z_us_was_missing": [0, 0, 0, 0, 1],
    "county_freq": [3, 3, 1, 1, 3],
}


def deliver(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / LAYOUTS[name].file_name).write_text(text)
    return str(folder)


def list_table_names(folder: Path) -> set[str]:
    return {
        path.name
        for path in folder.iterdir()
        if path.is_dir() and not path.name.startswith("_")
    }


def stop(*_):
    raise KeyboardInterrupt


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    return run.read_extracts(
        spark, deliver(tmp_path_factory.mktemp("delivery") / "in", DELIVERY)
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("run")
    (folder / "directions.yaml").write_text("lower_is_better: [READMIT]")
    settings = replace(SETTINGS, lower_is_better=())
    return run.run_gold(
        spark,
        deliver(folder / "in", DELIVERY),
        folder / "out",
        settings,
        folder / "directions.yaml",
    )


def test_gold_matches_expected_values(finished):
    assert finished.gold.columns == list(EXPECTED_GOLD)
    assert_rows_equal(finished.gold, zip(*EXPECTED_GOLD.values()))


def test_published_files(finished):
    folder = Path(finished.folder)
    assert list_table_names(folder) == finished.tables.keys() - {"clean_survey_summary"}
    assert [
        record["feature"] for record in read_csv_folder(folder / "manifest")
    ] == list(EXPECTED_GOLD)
    assert (
        sorted(record["ccn"] for record in read_csv_folder(folder / "gold"))
        == EXPECTED_GOLD["ccn"]
    )
    roster = {
        record["ccn"]: record
        for record in read_csv_folder(folder / "clean_provider_info")
    }
    assert (roster["000001"]["remark"], roster["000003"]["county"]) == (
        'a "note",\non two lines',
        "Baker",
    )
    assert all(
        float(record["value"]) < 0
        for record in read_csv_folder(folder / "clean_qm_long")
    )
    assert {"Roster rows: 6", "Distinct Gold keys: 5"} <= set(
        (folder / "report.txt").read_text().splitlines()
    )


def test_inventory_counts_records_not_lines(finished):
    inventory = {row.output: tuple(row)[1:] for row in finished.inventory().collect()}
    assert inventory["clean_provider_info"] == (True, 6, 5)
    assert inventory["clean_survey_summary"] == (False, 0, 0)
    assert inventory["manifest"] == (True, len(EXPECTED_GOLD), None)


@pytest.mark.parametrize(
    ("absent", "lost"),
    [
        (
            ["penalties"],
            {"penalty_events_36mo", "total_fines_usd_36mo", "had_any_payment_denial"},
        ),
        (
            ["survey_dates"],
            {"last_health_survey_date", "days_since_last_health_survey"},
        ),
        (["health_citations"], {"severity_rate_per_100_beds"}),
        (["vbp_performance"], {"vbp_incentive_multiplier"}),
        (["qm_claims", "survey_summary"], set()),
        (["qm_claims", "qm_mds"], {"qm_domain_z_state", "qm_domain_z_us"}),
    ],
)
def test_missing_domain_omits_only_its_own_columns(extracts, absent, lost):
    assembled_df = assemble_extracts(
        {name: df for name, df in extracts.items() if name not in absent}, SETTINGS
    )
    assert set(list(EXPECTED_GOLD)[:14]) - set(assembled_df.columns) == lost
    assert assembled_df.count() == 5


def test_key_only_extracts_produce_null_features(spark, tmp_path):
    files = dict.fromkeys(LAYOUTS, "ccn\n7\n") | {"qm_claims": ""}
    row = build_gold(
        run.read_extracts(spark, deliver(tmp_path / "in", files)), SETTINGS
    ).first()
    assert row.ccn == "000007"
    assert (
        row.penalty_events_36mo,
        row.total_fines_usd_36mo,
        row.had_any_payment_denial,
    ) == (1, 0, 0)
    assert {
        row.severity_rate_per_100_beds,
        row.vbp_incentive_multiplier,
        row.qm_domain_z_us,
    } == {None}


def test_roster_is_required(spark, tmp_path):
    with pytest.raises(MissingRosterError, match=LAYOUTS["provider_info"].file_name):
        run.run_gold(
            spark,
            deliver(tmp_path / "in", {"penalties": DELIVERY["penalties"]}),
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


def test_benchmarks_override_peer_stats_with_sign_adjusted_means(
    spark, extracts, tmp_path
):
    averages_csv = "State,Measure ID,State Mean,State Std\nAL,READMIT,12,2\nAL,READMIT,0,1\nTX,READMIT,5,0\n"
    benchmarks = run.read_extracts(
        spark, deliver(tmp_path / "in", {"state_us_averages": averages_csv})
    )
    scores_df = assemble_extracts(extracts | benchmarks, SETTINGS).select(
        "ccn", "qm_domain_z_state", "qm_domain_z_us"
    )
    assert_rows_equal(
        scores_df, zip(EXPECTED_GOLD["ccn"], [1, -4, -9, None, None], [None] * 5)
    )


def test_imputed_columns_and_strategy_are_configurable(extracts):
    settings = replace(
        SETTINGS,
        imputed=[*IMPUTED_FEATURES, "had_any_payment_denial"],
        zero_filled=["penalty_events_36mo"],
    )
    no_penalty_row = build_gold(extracts, settings).filter("ccn = '000003'").first()
    assert (
        no_penalty_row.penalty_events_36mo,
        no_penalty_row.penalty_events_36mo_was_missing,
    ) == (0, 1)
    assert no_penalty_row.had_any_payment_denial == 0.5


def test_file_names_and_roles_can_be_overridden(spark, tmp_path):
    (tmp_path / "fines.csv").write_text("Home,Fine,Paid\n1,5,3\n")
    loaded_extracts = run.read_extracts(
        spark,
        tmp_path,
        {"penalties": "fines.csv"},
        {"penalties": {"key": "home", "amount": "paid"}},
    )
    assert_rows_equal(
        loaded_extracts["penalties"].select("provider_number", "fine_amount"),
        [("1", "3")],
    )
    with pytest.raises(ValueError, match="Unknown extracts"):
        run.read_extracts(spark, tmp_path, {"fines": "fines.csv"})


def test_rerun_overwrites_all_outputs_after_interruption(
    spark, extracts, tmp_path, monkeypatch
):
    roster = {"provider_info": extracts["provider_info"]}
    run.publish_gold(
        spark, roster | {"penalties": extracts["penalties"]}, tmp_path, SETTINGS
    )
    initial_contents = read_folder_contents(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(run, "complete", stop)
        run.publish_gold(spark, roster, tmp_path, SETTINGS)
    assert read_folder_contents(tmp_path) == initial_contents

    rerun = run.publish_gold(spark, roster, tmp_path, SETTINGS)
    assert read_folder_contents(tmp_path).keys() == initial_contents.keys()
    non_empty_tables = {
        table
        for table in list_table_names(tmp_path)
        if read_csv_folder(tmp_path / table)
    }
    assert non_empty_tables == {"clean_provider_info", "gold", "manifest"}
    assert [list(record) for record in read_csv_folder(tmp_path / "gold")] == [
        rerun.gold.columns
    ] * 5


def test_malformed_files_fail_run_or_are_rejected_until_resent(spark, tmp_path, capsys):
    folder = Path(deliver(tmp_path / "in", {"provider_info": "ccn,state\n1,AL\n"}))
    penalties_dir = folder / LAYOUTS["penalties"].file_name
    output_dir = folder / "outputs"
    penalties_dir.mkdir()
    # Simulate malformed input: an amount with an unquoted comma and a truncated file.
    for name, records in {
        "a": "1,1\n",
        "b": "1,20\n1,3,000\n",
        "c": '1,400\n1,"50,0',
    }.items():
        (penalties_dir / f"{name}.csv").write_text(f"ccn,fine\n{records}")

    main(["in-place", "--data-dir", str(folder), "--reject-damaged"])
    assert read_csv_folder(output_dir / "gold")[0]["total_fines_usd_36mo"] == "1.0"
    assert [
        tuple(record.values())
        for record in read_csv_folder(output_dir / "rejected_files")
    ] == [
        ("penalties", (penalties_dir / "b.csv").as_uri(), "long_record"),
        ("penalties", (penalties_dir / "c.csv").as_uri(), "unclosed_quote"),
    ]
    assert "Rejected files: 2" in (output_dir / "report.txt").read_text()

    initial_contents = read_folder_contents(output_dir)
    with pytest.raises(SystemExit, match="1"):
        main(["in-place", "--data-dir", str(folder)])
    assert "c.csv has an unclosed quote" in capsys.readouterr().err
    (penalties_dir / "c.csv").write_text('ccn,fine\n1,400\n1,"50,000"\n')
    with pytest.raises(MalformedFileError, match="b.csv has a record longer"):
        run.run_in_place(spark, folder, SETTINGS)
    assert read_folder_contents(output_dir) == initial_contents

    (penalties_dir / "b.csv").write_text('ccn,fine\n1,20\n1,"3,000"\n')
    run.run_in_place(spark, folder, SETTINGS)
    assert read_csv_folder(output_dir / "gold")[0]["total_fines_usd_36mo"] == "53421.0"
    assert read_csv_folder(output_dir / "rejected_files") == []


def test_refresh_rejects_malformed_files_keeps_benchmarks_and_ingests_resent_files(
    spark, tmp_path
):
    store = VersionedFolder(spark, tmp_path / "store")
    averages_csv = "state,measure_id,state_mean,state_std\nAL,M,1,2\n"
    initial_files = {
        "provider_info": "ccn,state\n1,AL\n",
        "qm_mds": "ccn,measure_id,value\n1,M,7\n",
    }
    june_dir = deliver(
        tmp_path / "june", initial_files | {"state_us_averages": averages_csv}
    )
    refresh.refresh_from_files(store, "june", june_dir, SETTINGS)

    def read_fines_and_score():
        return (
            store.read("gold")
            .select("total_fines_usd_36mo", "qm_domain_z_state")
            .collect()
        )

    # Simulate malformed input: a truncated benchmark file and an amount with an unquoted comma.
    july_dir = deliver(tmp_path / "july", {"state_us_averages": averages_csv + 'TX,"M'})
    penalties_dir = Path(july_dir, LAYOUTS["penalties"].file_name)
    penalties_dir.mkdir()
    for name, records in {"a": "1,1\n", "b": "1,20\n1,3,000\n"}.items():
        (penalties_dir / f"{name}.csv").write_text(f"ccn,fine\n{records}")
    with pytest.raises(MalformedFileError):
        refresh.refresh_from_files(store, "july", july_dir, SETTINGS)
    assert len(store.versions()) == 1

    dir_args = ["--data-dir", str(july_dir), "--out-dir", store.root]
    main(
        [
            "refresh",
            *dir_args,
            "--as-of",
            "2025-09-30",
            "--delivery",
            "july",
            "--reject-damaged",
        ]
    )
    expected_reasons = [
        ("penalties", "long_record"),
        ("state_us_averages", "unclosed_quote"),
    ]
    assert_rows_equal(
        store.read("rejected_files").select("extract", "reason"), expected_reasons
    )
    assert read_fines_and_score() == [(1, 3)]

    resent_dir = deliver(
        tmp_path / "resent", {"penalties": 'ccn,fine\n1,20\n1,"3,000"\n'}
    )
    refresh.refresh_from_files(
        store, "july resent", resent_dir, SETTINGS, reject_damaged=True
    )
    assert (
        read_fines_and_score() == [(3021, 3)] and store.read("rejected_files").isEmpty()
    )


def test_refresh_applies_each_delivery_exactly_once_despite_interruption(
    spark, extracts, tmp_path, monkeypatch
):
    store = VersionedFolder(spark, tmp_path)
    penalties_df = extracts["penalties"]
    first_batch = {
        "provider_info": extracts["provider_info"],
        "penalties": penalties_df.filter("issued_date IS NULL"),
    }
    second_batch = extracts | {
        "penalties": penalties_df.filter("issued_date IS NOT NULL")
    }
    del second_batch["provider_info"]
    refresh.refresh_gold(store, "first", first_batch, SETTINGS)
    initial_rows = store.read("gold").collect()

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "complete", stop)
        refresh.refresh_gold(store, "second", second_batch, SETTINGS)
    assert_rows_equal(store.read("gold"), initial_rows)

    for delivery_id, batch in [
        ("second", second_batch),
        ("second", second_batch),
        ("first", first_batch),
    ]:
        refresh.refresh_gold(store, delivery_id, batch, SETTINGS)
        assert_rows_equal(store.read("gold"), zip(*EXPECTED_GOLD.values()))
    with pytest.raises(ValueError, match="another window"):
        refresh.refresh_gold(
            store, "third", second_batch, replace(SETTINGS, window_months=12)
        )
    with pytest.raises(ValueError, match="cannot go back"):
        refresh.refresh_gold(
            store, "third", second_batch, replace(SETTINGS, as_of=date(2025, 9, 29))
        )


def test_events_expire_from_window_as_date_advances(spark, extracts, tmp_path):
    store = VersionedFolder(spark, tmp_path)
    batch = {
        name: extracts[name] for name in ("provider_info", "penalties", "survey_dates")
    }
    refresh.refresh_gold(store, "all", batch, SETTINGS)
    columns = [
        "total_fines_usd_36mo",
        "total_fines_usd_36mo_was_missing",
        "had_any_payment_denial",
    ]
    next_day = date(2025, 10, 1)
    three_years_later = date(2028, 9, 30)
    for as_of, expected in [
        (next_day, [(200, 0, 0, 11), (0, 0, 1, 31)]),
        (three_years_later, [(200, 0, 0, 1106), (200, 1, None, 1126)]),
        (next_day, [(200, 0, 0, 1106), (200, 1, None, 1126)]),
    ]:
        refresh.advance_gold(store, replace(SETTINGS, as_of=as_of))
        assert_rows_equal(
            store.read("gold")
            .filter("ccn < '000003'")
            .select(*columns, "days_since_last_health_survey"),
            expected,
        )


def test_new_version_rewrites_only_affected_tables(spark, extracts, tmp_path, capsys):
    store = VersionedFolder(spark, tmp_path / "store")
    unsigned_settings = replace(SETTINGS, lower_is_better=())
    refresh.refresh_gold(store, "all", extracts, SETTINGS)
    refresh.refresh_gold(store, "reversed", {}, unsigned_settings)
    assert_rows_equal(
        store.read("gold").select("ccn", "qm_domain_z_state"),
        zip(EXPECTED_GOLD["ccn"], [-1, 0, 1, 0, 0]),
    )
    # Corrupt files that advance_gold should not read: the latest measures and an expired month partition.
    v1_dir = Path(store.versions()[0])
    for part_file in [
        *v1_dir.glob("measures/*.parquet"),
        *v1_dir.glob("citations/event_month=2024-01/*.parquet"),
    ]:
        part_file.write_bytes(b"not parquet")

    later_settings = replace(unsigned_settings, as_of=date(2027, 6, 1))
    refresh.advance_gold(store, later_settings)
    assert_rows_equal(
        store.read("gold"), build_gold(extracts, later_settings).collect()
    )
    refresh.refresh_gold(
        store,
        "fine",
        {"penalties": extracts["penalties"].filter("fine_amount = '200'")},
        later_settings,
    )
    versions = store.versions()
    written_tables = [list_table_names(Path(version)) for version in versions[1:]]
    assert written_tables == [{"gold", "scores"}, {"gold"}, {"gold", "penalties"}]

    main(["compare", *versions[-2:], "--out-dir", str(tmp_path / "changes")])
    changes_df = spark.read.parquet(capsys.readouterr().out.strip()).filter(
        "NOT fill_only"
    )
    expected = [
        ("000001", "penalty_events_36mo", 1, 2),
        ("000001", "total_fines_usd_36mo", 200, 400),
    ]
    assert_rows_equal(
        changes_df.select("ccn", "feature", "old_number", "new_number"), expected
    )


def test_stored_preprocessing_reproduces_gold_and_transforms_new_rows_independently(
    spark, extracts, tmp_path
):
    store = VersionedFolder(spark, tmp_path)
    training_df = materialize(assemble_extracts(extracts, SETTINGS))
    fit_and_store_preprocessing(store, training_df, SETTINGS)
    assert_rows_equal(
        apply_preprocessing(store, training_df, SETTINGS), zip(*EXPECTED_GOLD.values())
    )
    new_rows = [
        ("7", "AL", None, "Adams"),
        ("8", "WY", None, "Unseen"),
        ("9", "WY", 5.0, "Unseen"),
    ]
    new_df = make_df(
        spark,
        "ccn string, state string, number_of_certified_beds double, county string",
        new_rows,
    )
    expected = [
        ("7", "AL", 75, "Adams", 1, 3),
        ("8", "WY", 75, "Other", 1, 1),
        ("9", "WY", 5, "Other", 0, 1),
    ]
    assert_rows_equal(apply_preprocessing(store, new_df, SETTINGS), expected)
    assert len(store.versions()) == 1


def test_diff_cells_reports_changed_added_and_removed_values(spark):
    schema = "id int, x double, x_was_missing int, seen timestamp_ntz"
    old_df = make_df(
        spark, schema, [(1, 1e6, 0, None), (2, 5.0, 1, None), (3, 7.0, None, None)]
    )
    new_df = make_df(
        spark,
        schema,
        [
            (1, 1e6 + 1e-4, 0, datetime(2025, 9, 7)),
            (2, 6.0, 1, None),
            (4, None, 1, None),
        ],
    )
    expected = [
        (1, "seen", "changed", None, None, None, "2025-09-07 00:00:00", False),
        (2, "x", "changed", 5.0, 6.0, None, None, True),
        (3, "x", "removed", 7.0, None, None, None, False),
        (4, "x_was_missing", "added", None, 1.0, None, None, False),
    ]
    assert_rows_equal(diff_cells(old_df, new_df, "id"), expected)
    assert diff_cells(new_df, new_df, "id").isEmpty()


def test_mixed_line_endings_preserve_values_and_row_no_is_not_published(
    spark, tmp_path
):
    roster_csv = "ccn,city,number_of_certified_beds\n1,First,10\r\n2,B,20\r\n3,C,30\n1,Second,40\r\n"
    folder = deliver(tmp_path / "in", {"provider_info": roster_csv})
    (tmp_path / "in" / run.DIRECTION_FILE).write_text("lower_is_better: [READMIT]")
    with pytest.warns(UserWarning, match="measure_direction.yaml is not used"):
        result = run.run_gold(spark, folder, tmp_path / "out", spread=True)
    assert_rows_equal(
        result.gold,
        [("000001", 10, "First", 0), ("000002", 20, "B", 0), ("000003", 30, "C", 0)],
    )
    assert (
        "row_no" not in read_csv_folder(Path(result.folder) / "clean_provider_info")[0]
    )


def test_cli_in_place_with_custom_date_formats(spark, tmp_path):
    issued_dates = [
        "2021-03-04T10:00:00",
        "Mar 4, 2021",
        "Mar 4, 2025",
        "Feb 30, 2021",
        "20210304",
    ]
    fines_csv = "ccn,date,fine\n" + "".join(
        f'1,"{day}",{2**index}\n' for index, day in enumerate(issued_dates)
    )
    files = {
        "provider_info": DELIVERY["provider_info"],
        "penalties": fines_csv,
        "qm_mds": DELIVERY["qm_mds"],
    }
    folder = Path(deliver(tmp_path / "in", files))
    (folder / run.DIRECTION_FILE).write_text("lower_is_better: [READMIT]")
    format_args = [
        "--date-layout",
        "yyyy-MM-dd'T'HH:mm:ss",
        "--date-layout",
        "MMM d, yyyy",
    ]
    main(
        [
            "in-place",
            "--data-dir",
            str(folder),
            "--as-of",
            "2025-09-30",
            "--single-line",
            "qm_mds",
            *format_args,
        ]
    )
    output_dir = folder / "outputs"
    assert (
        read_csv_folder(output_dir / "clean_penalties_36mo")[0]["total_fines_usd_36mo"]
        == "12.0"
    )
    assert sorted(
        record["value"] for record in read_csv_folder(output_dir / "clean_qm_long")
    ) == ["-20.0", "-30.0"]
    with pytest.raises(ValueError, match="date layout"):
        Settings(date_layouts=["yy-MM-dd"])


def test_earlier_delivery_takes_precedence_without_row_numbers(spark, tmp_path):
    store = VersionedFolder(spark, tmp_path / "store")
    for delivery_id, roster_csv in [
        ("july", "ccn,city\n9,Other\n1,First\n"),
        ("august", "ccn,city\n1,Second\n"),
    ]:
        extracts = run.read_extracts(
            spark, deliver(tmp_path / delivery_id, {"provider_info": roster_csv})
        )
        refresh.refresh_gold(store, delivery_id, extracts, SETTINGS)
    assert_rows_equal(store.read("gold"), [("000001", "First"), ("000009", "Other")])


def test_cli_build(spark, tmp_path, capsys):
    data_dir = deliver(tmp_path / "in", {"provider_info": DELIVERY["provider_info"]})
    (tmp_path / "in" / "fines.csv").write_text(DELIVERY["penalties"])
    options = "--as-of 2025-09-30 --months-window 12 --min-count-rare 1 --file penalties=fines.csv".split()
    main(
        ["build", "--data-dir", data_dir, "--out-dir", str(tmp_path / "out"), *options]
    )
    gold = {
        record["ccn"]: record
        for record in read_csv_folder(Path(capsys.readouterr().out.strip()) / "gold")
    }
    assert (gold["000001"]["total_fines_usd_36mo"], gold["000003"]["county"]) == (
        "200.0",
        "Baker",
    )


def test_cli_job(spark, datasets, tmp_path, capsys):
    dir_args = ["--data-dir", str(datasets["odd"]), "--out-dir", str(tmp_path)]
    main(["job", "penalty_rollup", *dir_args, "--as-of", "2026-01-01"])
    result_df = spark.read.parquet(f"{capsys.readouterr().out.strip()}/penalty_rollup")
    assert (
        result_df.count()
        == len(
            read_csv_folder(tmp_path / "tables" / "00000001" / "clean_penalties_36mo")
        )
        > 0
    )


def test_cli_reports_missing_roster(spark, tmp_path, capsys):
    dir_args = ["--data-dir", str(tmp_path), "--out-dir", str(tmp_path / "out")]
    with pytest.raises(SystemExit, match="1"):
        main(["refresh", *dir_args, "--as-of", "2025-09-30", "--delivery", "july"])
    assert "roster" in capsys.readouterr().err
