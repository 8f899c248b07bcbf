"""End-to-end pipeline: read a folder of CSV extracts and publish domain tables, Gold, a manifest and a report."""

import warnings
from collections.abc import Collection, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.operators.combine import (
    create_values_df,
    union_with_source,
    union_all,
)
from featuretable.operators.schema import conform_schema
from featuretable.plans.events.surveys import survey_totals
from featuretable.plans.gold.features import (
    BENCHMARKS_EXTRACT,
    assemble_features,
    complete,
    domain_features,
    require_roster,
)
from featuretable.plans.gold.summaries import Tables, summarize_domains
from featuretable.plans.layouts import LAYOUTS
from featuretable.plans.measures.panel import (
    MEASURE_SOURCES,
    get_latest_typed_rows,
    union_measure_extracts,
    negate_lower_is_better,
    typed_measures,
)
from featuretable.plans.settings import Settings
from featuretable.runtime import (
    job_pool,
    map_concurrently,
    materialize,
    materialize_table,
)
from featuretable.sources.csv_damage import (
    MalformedFile,
    find_unclosed_quotes,
    reporting_damage,
)
from featuretable.sources.csv_files import (
    align_row_order_types,
    find_damaged_files,
    find_long_records,
    read_csv,
    read_csv_text,
    drop_file_order,
    write_csv,
)
from featuretable.sources.directions import read_lower_is_better
from featuretable.sources.filesystem import exists, join_path, write_text
from featuretable.sources.outputs import OutputFolder

GOLD = "gold"
MANIFEST = "manifest"
REPORT = "report.txt"
REJECTED = "rejected_files"
QUARANTINE_OUTPUT = "quarantined_records"

# Optional entries in an input folder, alongside the extracts.
DIRECTION_FILE = "measure_direction.yaml"
OUTPUT_FOLDER = "outputs"

# Output table name for each domain's features.
DOMAIN_OUTPUTS = {
    "roster": "clean_provider_info",
    "penalties": "clean_penalties_36mo",
    "surveys": "clean_survey_dates",
    "citations": "clean_health_citations_36mo",
    "incentives": "clean_vbp",
    "measures": "clean_qm_facility_zscores",
}
SURVEY_TOTALS_OUTPUT = "clean_survey_summary"
MEASURES_OUTPUT = "clean_qm_long"
OUTPUTS = (
    GOLD,
    MANIFEST,
    REPORT,
    REJECTED,
    SURVEY_TOTALS_OUTPUT,
    MEASURES_OUTPUT,
    *DOMAIN_OUTPUTS.values(),
)

# Malformed files, keyed by extract name.
Rejections = Mapping[str, Collection[MalformedFile]]


@dataclass(frozen=True)
class GoldRun:
    """The result of a run: its output folder, all its tables by name, and the names of those that were written."""

    folder: str
    tables: Tables
    written: frozenset[str]

    @property
    def gold(self) -> DataFrame:
        """The Gold table."""
        return self.tables[GOLD]

    def inventory(self) -> DataFrame:
        """Return one row per output, with a ``written`` flag and the row and distinct key counts of its files."""
        spark = self.gold.sparkSession
        keys_df = union_all(
            read_csv(
                spark, join_path(self.folder, name), self.tables[name].columns
            ).select(
                F.lit(name).alias("output"),
                *(["ccn"] if "ccn" in self.tables[name].columns else []),
            )
            for name in sorted(self.written)
        )
        counts_df = keys_df.groupBy("output").agg(
            F.count("*").alias("records"), F.count_distinct("ccn").alias("keys")
        )
        keyed_outputs = [
            name for name, table in self.tables.items() if "ccn" in table.columns
        ]
        return (
            create_values_df(spark, "output", self.tables)
            .join(counts_df, "output", "left")
            .select(
                "output",
                F.col("output").isin(*self.written).alias("written"),
                F.zeroifnull("records").alias("row_count"),
                F.when(F.col("output").isin(keyed_outputs), F.zeroifnull("keys")).alias(
                    "distinct_keys"
                ),
            )
        )


def manifest(gold: DataFrame) -> DataFrame:
    """Return one ``feature`` row per Gold column, in order, since the schema depends on the available inputs."""
    return create_values_df(gold.sparkSession, "feature", gold.columns)


def build_rejected_files_df(spark: SparkSession, rejected: Rejections) -> DataFrame:
    """Return the ``extract``, ``file`` and ``reason`` of each rejected file."""
    rows = [
        {"extract": name, **malformed_file._asdict()}
        for name, files in rejected.items()
        for malformed_file in files
    ]
    schema = pa.schema(dict.fromkeys(("extract", *MalformedFile._fields), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)


def _render_report(
    roster: DataFrame, tables: Tables, settings: Settings, rejected: Rejections
) -> str:
    gold = tables[GOLD]
    lines = [
        "Gold feature table run",
        f"As of {settings.as_of}, window {settings.window_months} months, rare-level cutoff {settings.rare_cutoff}",
        f"Roster rows: {roster.count()}",
        f"Distinct Gold keys: {gold.agg(F.count_distinct('ccn')).first()[0]}",
        f"Gold columns: {len(gold.columns)}",
        f"Rejected files: {sum(map(len, rejected.values()))}",
    ]
    if QUARANTINE_OUTPUT in tables:
        lines.append(f"Quarantined records: {tables[QUARANTINE_OUTPUT].count()}")
    return "\n".join(lines) + "\n"


def _write_output(name: str, table: DataFrame, folder: str) -> bool:
    if name not in (GOLD, MANIFEST, REJECTED, QUARANTINE_OUTPUT) and table.isEmpty():
        return False
    write_csv(table, join_path(folder, name))
    return True


def publish_gold(
    spark: SparkSession,
    extracts: Tables,
    output_dir: str | None,
    settings: Settings,
    also: Tables | None = None,
    rejected: Rejections | None = None,
) -> GoldRun:
    """Build Gold from conformed text extracts and publish it with its domain tables, manifest and report.

    Empty domain tables and empty extra tables in ``also`` are skipped. Outputs have fixed names in ``output_dir`` and
    replace those of earlier runs only after all writes succeed. The list of ``rejected`` files is published too.
    """
    require_roster(extracts)
    tables: dict[str, DataFrame] = {}
    write_futures: dict[str, Future[bool]] = {}
    target = OutputFolder(spark, output_dir)
    with target.publish([*OUTPUTS, *(also or {})]) as folder, job_pool(spark) as submit:

        def submit_writes(outputs: Tables) -> None:
            tables.update(outputs)
            write_futures.update(
                {
                    name: submit(_write_output, name, table, folder)
                    for name, table in outputs.items()
                }
            )

        measure_extracts = {
            name: extract
            for name, extract in extracts.items()
            if name in MEASURE_SOURCES
        }
        other_extracts = {
            name: extract
            for name, extract in extracts.items()
            if name not in measure_extracts
        }
        lazy_summaries = summarize_domains(other_extracts, settings, whole_roster=True)
        summary_futures = {
            domain: submit(materialize, summary)
            for domain, summary in lazy_summaries.items()
        }
        submit_writes(also or {})
        if rejected is not None:
            submit_writes({REJECTED: build_rejected_files_df(spark, rejected)})
        if "survey_summary" in extracts:
            submit_writes(
                {SURVEY_TOTALS_OUTPUT: survey_totals(extracts["survey_summary"])}
            )
        if measure_extracts:
            # Materialize the largest input so it is read and parsed once for both its long table and its summary.
            parsed_df = typed_measures(
                union_measure_extracts(measure_extracts),
                date_layouts=settings.date_layouts,
            )
            typed_df = materialize_table(parsed_df, compression="zstd")
            long_df = negate_lower_is_better(
                typed_df, settings.lower_is_better
            ).selectExpr("* EXCEPT (source, row_no)", "source")
            submit_writes({MEASURES_OUTPUT: long_df})
            summary_futures["measures"] = submit(
                materialize, get_latest_typed_rows(typed_df)
            )
        elif BENCHMARKS_EXTRACT in extracts:
            # Benchmarks are unused without measures, but a malformed file is detected only when it is parsed.
            extracts[BENCHMARKS_EXTRACT].count()
        summaries = {
            domain: future.result() for domain, future in summary_futures.items()
        }

        features = domain_features(
            summaries, extracts.get(BENCHMARKS_EXTRACT), settings
        )
        if "measures" in features:
            features["measures"] = materialize(features["measures"])
        submit_writes(
            {
                DOMAIN_OUTPUTS[domain]: drop_file_order(table)
                for domain, table in features.items()
            }
        )

        gold = materialize(complete(assemble_features(features), settings))
        submit_writes({GOLD: gold, MANIFEST: manifest(gold)})
        write_text(
            spark,
            join_path(folder, REPORT),
            _render_report(features["roster"], tables, settings, rejected or {}),
        )
        written = frozenset(
            name for name, future in write_futures.items() if future.result()
        )
    return GoldRun(target.root, tables, written)


def _extract_paths(
    spark: SparkSession, input_dir: str, file_names: Mapping[str, str] | None
) -> dict[str, str]:
    file_names = {name: layout.file_name for name, layout in LAYOUTS.items()} | dict(
        file_names or {}
    )
    paths = {
        name: join_path(input_dir, file_name) for name, file_name in file_names.items()
    }
    return {name: path for name, path in paths.items() if exists(spark, path)}


def find_damaged_extracts(
    spark: SparkSession,
    input_dir: str,
    file_names: Mapping[str, str] | None = None,
    single_line: Collection[str] = (),
    quotes_only: bool = False,
) -> dict[str, list[MalformedFile]]:
    """Return each extract's files with an unclosed quote or, unless ``quotes_only``, a record with too many fields."""
    paths = _extract_paths(spark, input_dir, file_names)
    find_malformed = find_unclosed_quotes if quotes_only else find_damaged_files
    return map_concurrently(
        spark,
        lambda name: find_malformed(spark, paths[name], name in single_line),
        paths,
    )


def _collect_quarantined_records(
    spark: SparkSession,
    input_dir: str,
    file_names: Mapping[str, str] | None,
    single_line: Collection[str],
    rejected: Rejections,
) -> DataFrame:
    """Return the records with too many fields from all non-rejected files, tagged with their ``extract``."""
    paths = _extract_paths(spark, input_dir, file_names)

    def find_records(name: str) -> DataFrame:
        return find_long_records(
            spark, paths[name], name in single_line, rejected.get(name, ())
        )

    return union_with_source(
        map_concurrently(spark, find_records, paths), "extract"
    ).selectExpr("extract", "* EXCEPT (extract)")


def read_extracts(
    spark: SparkSession,
    input_dir: str,
    file_names: Mapping[str, str] | None = None,
    role_overrides: Mapping[str, Mapping[str, str]] | None = None,
    single_line: Collection[str] = (),
    spread: bool = False,
    rejected: Rejections | None = None,
    skip_long: bool = False,
) -> dict[str, DataFrame]:
    """Read the extracts present in ``input_dir`` and conform their schemas.

    Args:
        file_names: File names by extract, where they differ from the published ones.
        role_overrides: By extract, the normalized column name to use for a role instead of detecting it.
        single_line: Extracts with no line breaks inside fields. Their large files are split with fewer scans.
        spread: Rebalance the other extracts across partitions right after reading, so that downstream work runs in
            parallel. This helps when an extract is a single unsplittable file, such as a compressed one.
        rejected: Files to skip, as returned by :func:`find_damaged_extracts`. Without it, a malformed file is an error.
        skip_long: Drop records with more fields than the header, for callers that report them separately.
    """
    unknown = {
        *(file_names or {}),
        *(role_overrides or {}),
        *single_line,
    } - LAYOUTS.keys()
    if unknown:
        raise ValueError(
            f"Unknown extracts {sorted(unknown)}; expected some of {list(LAYOUTS)}."
        )
    paths = _extract_paths(spark, input_dir, file_names)

    def read_extract(name: str) -> DataFrame:
        options = {
            "ordered": LAYOUTS[name].ordered,
            "single_line": name in single_line,
            "skip_long": skip_long,
        }
        raw_df = read_csv_text(
            spark, paths[name], rejected=(rejected or {}).get(name), **options
        )
        if spread and name not in single_line:
            raw_df = raw_df.hint("rebalance")
        return conform_schema(
            raw_df, LAYOUTS[name].roles, (role_overrides or {}).get(name)
        )

    extracts = map_concurrently(spark, read_extract, paths)
    return extracts | align_row_order_types(
        {name: extracts[name] for name in MEASURE_SOURCES if name in extracts}
    )


def warn_of_unused_directions(
    spark: SparkSession, input_dir: str, settings: Settings
) -> None:
    """Warn if the folder has a direction file but no measure is negated, since scores then have the wrong sign."""
    path = join_path(input_dir, DIRECTION_FILE)
    if not settings.lower_is_better and exists(spark, path):
        warnings.warn(
            f"{path} is not used unless it is named as the direction file.",
            stacklevel=3,
        )


def run_gold(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings | None = None,
    direction_file: str | None = None,
    reject_damaged: bool = False,
    quarantine: bool = False,
    **reading,
) -> GoldRun:
    """Build Gold from the CSV extracts in ``input_dir`` and publish it under ``output_dir``.

    Only the roster is required. By default the run is as of today, with a 36-month window, a rare-level cutoff of 50
    and no negated measures. ``direction_file`` is a YAML file that lists the measures to negate under
    ``lower_is_better``. Additional keyword arguments are passed to :func:`read_extracts`.

    A file with an unclosed quote or a record with more fields than its header raises ``MalformedFileError`` and leaves
    earlier outputs unchanged. With ``reject_damaged``, such files are skipped entirely instead and listed with their
    reasons in the ``rejected_files`` output. With ``quarantine``, only the record with too many fields is dropped: its
    raw text goes to the ``quarantined_records`` output and the rest of the file is loaded. An unclosed quote still
    invalidates the whole file.
    """
    settings = settings or Settings()
    if direction_file:
        settings = replace(
            settings, lower_is_better=read_lower_is_better(spark, direction_file)
        )
    else:
        warn_of_unused_directions(spark, input_dir, settings)
    file_options = (reading.get("file_names"), reading.get("single_line", ()))
    rejected = (
        find_damaged_extracts(spark, input_dir, *file_options, quotes_only=quarantine)
        if reject_damaged
        else None
    )
    with reporting_damage():
        extracts = read_extracts(
            spark, input_dir, rejected=rejected, skip_long=quarantine, **reading
        )
        require_roster(extracts)
        extra_outputs = (
            {
                QUARANTINE_OUTPUT: _collect_quarantined_records(
                    spark, input_dir, *file_options, rejected or {}
                )
            }
            if quarantine
            else None
        )
        return publish_gold(
            spark, extracts, output_dir, settings, extra_outputs, rejected
        )


def run_in_place(
    spark: SparkSession, folder: str, settings: Settings | None = None, **reading
) -> GoldRun:
    """Call :func:`run_gold` on a folder, using its ``measure_direction.yaml``, if any, and writing to its ``outputs``."""
    direction_path = join_path(folder, DIRECTION_FILE)
    direction_file = direction_path if exists(spark, direction_path) else None
    return run_gold(
        spark,
        folder,
        join_path(folder, OUTPUT_FOLDER),
        settings,
        direction_file,
        **reading,
    )
