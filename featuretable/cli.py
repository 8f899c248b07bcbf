"""The command line: build Gold from CSV extracts, refresh a stored Gold table, or run any job on Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from featuretable.jobs import JOBS
from featuretable.plans.gold.corrections import correct_from_files, refresh_correctable
from featuretable.plans.gold.features import MissingRosterError
from featuretable.plans.gold.refresh import (
    history_position,
    publish_changes,
    refresh_from_files,
    refresh_gold,
)
from featuretable.plans.gold.run import (
    run_gold,
    run_in_place,
    warn_of_unused_directions,
)
from featuretable.plans.layouts import LAYOUTS
from featuretable.plans.settings import RARE_CATEGORY_THRESHOLD, WINDOW_MONTHS, Settings
from featuretable.session import create_session
from featuretable.sources.csv_damage import MalformedFileError, reporting_damage
from featuretable.sources.directions import read_lower_is_better
from featuretable.sources.filesystem import join_path
from featuretable.sources.outputs import OutputFolder
from featuretable.sources.segments import list_expirable_versions
from featuretable.sources.sinks import publish, write_parquet
from featuretable.sources.versions import VersionedFolder


def _parse_file_override(argument: str) -> tuple[str, str]:
    extract, _, file_name = argument.partition("=")
    if extract not in LAYOUTS or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected EXTRACT=FILE with one of these extracts: {', '.join(LAYOUTS)}"
        )
    return extract, file_name


def _build_settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    config_path = options.measure_direction_config
    lower_is_better = read_lower_is_better(spark, config_path) if config_path else ()
    as_of = options.as_of or date.today()
    date_layouts = options.date_layout
    return Settings(
        as_of,
        options.months_window,
        options.min_count_rare,
        lower_is_better,
        date_layouts=date_layouts,
    )


def _get_read_options(options: argparse.Namespace) -> dict:
    return {
        "file_names": dict(options.file),
        "single_line": options.single_line,
        "spread": options.spread,
    }


def _run_build(spark: SparkSession, options: argparse.Namespace) -> str:
    read_options = _get_read_options(options) | {
        "reject_damaged": options.reject_damaged,
        "quarantine": options.quarantine,
    }
    return run_gold(
        spark,
        options.data_dir,
        options.out_dir,
        _build_settings(spark, options),
        **read_options,
    ).folder


def _run_build_in_place(spark: SparkSession, options: argparse.Namespace) -> str:
    read_options = _get_read_options(options) | {
        "reject_damaged": options.reject_damaged,
        "quarantine": options.quarantine,
    }
    return run_in_place(
        spark, options.data_dir, _build_settings(spark, options), **read_options
    ).folder


def _run_recover(spark: SparkSession, options: argparse.Namespace) -> str:
    OutputFolder(spark, options.out_dir).recover()
    return options.out_dir


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> str:
    store = VersionedFolder(spark, options.out_dir)
    settings = _build_settings(spark, options)
    warn_of_unused_directions(spark, options.data_dir, settings)
    refresh_fn = (
        refresh_correctable
        if options.correctable or history_position(store)
        else refresh_gold
    )
    read_options = _get_read_options(options) | {
        "reject_damaged": options.reject_damaged
    }
    refresh_from_files(
        store,
        options.delivery,
        options.data_dir,
        settings,
        refresh=refresh_fn,
        **read_options,
    )
    return store.current()


def _correct(spark: SparkSession, options: argparse.Namespace) -> str:
    store = VersionedFolder(spark, options.out_dir)
    settings = _build_settings(spark, options)
    correct_from_files(
        store,
        options.correction,
        options.data_dir,
        settings,
        options.withdraw,
        **_get_read_options(options),
    )
    return store.current()


def _run_compare(spark: SparkSession, options: argparse.Namespace) -> str:
    return publish_changes(spark, *options.versions, options.out_dir)


def _list_expirable(spark: SparkSession, options: argparse.Namespace) -> str:
    return "\n".join(list_expirable_versions(VersionedFolder(spark, options.out_dir)))


def _run_job(spark: SparkSession, options: argparse.Namespace) -> str:
    job = JOBS[options.name]
    optional_kwargs = {
        "output_dir": join_path(options.out_dir, "tables"),
        "as_of": options.as_of,
    }
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if value and name in inspect.signature(job).parameters
    }
    result_df = job(spark, options.data_dir, **job_kwargs)
    return publish(
        {options.name: result_df}, join_path(options.out_dir, "result"), write_parquet
    )


def _build_gold_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    repeatable = {"action": "append", "default": []}
    parser.add_argument(
        "--months-window",
        type=int,
        default=WINDOW_MONTHS,
        help="look-back window in 30-day months",
    )
    parser.add_argument(
        "--min-count-rare",
        type=int,
        default=RARE_CATEGORY_THRESHOLD,
        help="pool locations with fewer facilities",
    )
    parser.add_argument(
        "--file",
        type=_parse_file_override,
        metavar="EXTRACT=FILE",
        help="use another file name",
        **repeatable,
    )
    parser.add_argument(
        "--date-layout",
        metavar="PATTERN",
        help="also read dates like 'MMM d, yyyy'",
        **repeatable,
    )
    parser.add_argument(
        "--single-line",
        choices=LAYOUTS,
        metavar="EXTRACT",
        help="has no line breaks in cells; split it",
        **repeatable,
    )
    parser.add_argument(
        "--spread",
        action="store_true",
        help="share out the records of files that cannot be split",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    input_args, output_args, direction_args, reject_args, quarantine_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    input_args.add_argument(
        "--data-dir", required=True, help="folder that holds the input"
    )
    input_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="day that windows and recency are measured from",
    )
    output_args.add_argument("--out-dir", required=True, help="folder to publish into")
    direction_args.add_argument(
        "--measure-direction-config",
        help="YAML file that lists measures under lower_is_better",
    )
    reject_args.add_argument(
        "--reject-damaged",
        action="store_true",
        help="list damaged files and go on without them",
    )
    quarantine_args.add_argument(
        "--quarantine",
        action="store_true",
        help="set long records aside, and keep their files",
    )
    job_args = [input_args, output_args]
    gold_args = [input_args, _build_gold_parser(), output_args, direction_args]

    parser = argparse.ArgumentParser(prog="featuretable", description=__doc__)
    commands = parser.add_subparsers(required=True)
    build = commands.add_parser(
        "build",
        parents=[*gold_args, reject_args, quarantine_args],
        help="build Gold from CSV extracts",
    )
    build.set_defaults(run=_run_build)
    in_place = commands.add_parser(
        "in-place",
        parents=[*gold_args[:2], reject_args, quarantine_args],
        help="build Gold inside a folder",
    )
    in_place.set_defaults(run=_run_build_in_place, measure_direction_config=None)
    recover = commands.add_parser(
        "recover",
        parents=[output_args],
        help="finish a build that stopped while committing",
    )
    recover.set_defaults(run=_run_recover)
    refresh = commands.add_parser(
        "refresh",
        parents=[*gold_args, reject_args],
        help="merge CSV extracts into stored Gold",
    )
    refresh.add_argument(
        "--delivery",
        required=True,
        help="unique name of the delivery; a repeat has no effect",
    )
    refresh.add_argument(
        "--correctable",
        action="store_true",
        help="in a new store, keep the events for corrections",
    )
    refresh.set_defaults(run=_run_refresh)
    correct = commands.add_parser(
        "correct",
        parents=gold_args,
        help="restate penalties and citations in stored Gold",
    )
    correct.add_argument(
        "--correction",
        required=True,
        help="unique name of the correction; a repeat has no effect",
    )
    correct.add_argument(
        "--withdraw", action="store_true", help="strike the listed events instead"
    )
    correct.set_defaults(run=_correct)
    compare = commands.add_parser(
        "compare",
        parents=[output_args],
        help="list the cells that differ between stored Golds",
    )
    compare.add_argument(
        "versions",
        nargs=2,
        metavar="VERSION",
        help="the old and the new folder that refresh printed",
    )
    compare.set_defaults(run=_run_compare)
    expirable = commands.add_parser(
        "expirable",
        parents=[output_args],
        help="list the folders that a store no longer needs",
    )
    expirable.set_defaults(run=_list_expirable)
    job_parser = commands.add_parser(
        "job", help="run one job on a folder of Parquet tables"
    )
    job_commands = job_parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, job in JOBS.items():
        job_commands.add_parser(
            name, parents=job_args, help=inspect.getdoc(job).splitlines()[0]
        ).set_defaults(run=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the directories it published or listed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is _run_refresh and options.as_of is None:
        parser.error("refresh needs --as-of, which must be the same for all deliveries")
    if options.run is _correct and options.as_of is None:
        parser.error("correct needs --as-of, the store's date or a later one")
    try:
        with reporting_damage():
            print(
                options.run(
                    SparkSession.getActiveSession() or create_session(), options
                )
            )
    except (
        MissingRosterError,
        MalformedFileError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        parser.exit(1, f"featuretable: {error}\n")
