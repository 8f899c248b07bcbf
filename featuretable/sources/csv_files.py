"""Readers and writers for CSV files with headers. Columns are read as strings, and values round-trip losslessly."""

import re
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from featuretable.functions.expressions import column, literal, quoted
from featuretable.operators.clean import nullify_missing_values
from featuretable.operators.schema import columns_of_type, normalize_headers
from featuretable.runtime import materialize
from featuretable.sources.csv_blocks import has_large_splittable_file, read_raw_records
from featuretable.sources.csv_damage import (
    LONG_RECORD,
    MalformedFile,
    MalformedFileError,
    collect_malformed_files,
    find_unclosed_quotes,
    is_long_record,
    long_record_error,
)
from featuretable.sources.filesystem import decoded_path, is_folder, literal_glob

ROW_ORDER_COLUMN = "row_no"

# RFC 4180 escapes a quote by doubling it, while Spark defaults to a backslash. Surrounding spaces are part of a field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, Spark's parser recognizes only the first kind of line ending it sees, and merges records that use another.
_MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}

# Holds the raw text of records that do not match the header. Spark detects them only if it parses all columns.
_CORRUPT_RECORD_COLUMN = "_corrupt record"
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": False,
}

# A row's position: its file, its block's offset in that file, and an ID that increases within the block.
_ROW_POSITION_EXPR = "_metadata.file_path AS file, _metadata.file_block_start AS block, monotonically_increasing_id() AS row"

# Keep output files small enough that they never need splitting.
_RECORDS_PER_FILE = 1_000_000

# from_csv treats this character as a line ending, so occurrences in the data are escaped during parsing.
_LINE_END_SENTINEL = "\uffff"
_SENTINEL_ESCAPES = (("\ufffe", "\ufffe0"), (_LINE_END_SENTINEL, "\ufffe1"))


class _ParsedRecords(NamedTuple):
    """Parsed records, their column names, and expressions for the long-record flag, source file and row position."""

    table: DataFrame
    cells: list[str]
    is_long: Column
    file: Column
    place: Column


def _validate_header(columns: Sequence[str], path: str) -> None:
    if columns == ["\r"]:
        raise ValueError(f"{path} must begin with its header, not with a blank line.")
    if re.search(r"\r(?!\n|\Z)", ",".join(columns)):
        raise ValueError(
            f"The lines of {path} end in a bare carriage return; convert them to LF or CRLF."
        )


def _strip_trailing_cr(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the carriage return that a CRLF line ending leaves on the last non-null field of a record."""
    quoted_names = [quoted(name) for name in columns]
    trimmed = (
        F.expr(
            rf"IF({next_name} IS NULL AND endswith({name}, '\r'), left({name}, length({name}) - 1), {name})"
        )
        for name, next_name in zip(quoted_names, [*quoted_names[1:], "NULL"])
    )
    return df.withColumns(dict(zip(columns, trimmed)))


def _cast_row_numbers(df: DataFrame, path: str) -> DataFrame:
    message_sql = f"concat({literal(f'{path} has a {ROW_ORDER_COLUMN} that is not a whole number: ')}, coalesce({ROW_ORDER_COLUMN}, ''))"
    return df.withColumn(
        ROW_ORDER_COLUMN,
        F.expr(
            f"coalesce(try_cast({ROW_ORDER_COLUMN} AS BIGINT), raise_error({message_sql}))"
        ),
    )


def _resolve_input_paths(
    spark: SparkSession, path: str, rejected: Collection[MalformedFile]
) -> list[str]:
    """Return input paths that cover all files under ``path`` except the rejected ones."""
    if not rejected:
        return [str(path)]
    files = set(map(decoded_path, spark.read.text(str(path)).inputFiles()))
    return [
        literal_glob(file)
        for file in sorted(files - {malformed.file for malformed in rejected})
    ]


def _parse_records(
    raw_df: DataFrame, header: Sequence[str], columns: Sequence[str], folder: str | None
) -> DataFrame:
    """Parse raw records into ``columns``, the corrupt record column and ``_place``.

    If ``folder`` is given, every file in it must have this ``header``.
    """
    schema = ", ".join(
        [
            *(f"cell_{index} string" for index in range(len(columns))),
            f"{quoted(_CORRUPT_RECORD_COLUMN)} string",
        ]
    )
    options = {
        name: str(value)
        for name, value in (
            _CSV_OPTIONS | _PERMISSIVE_OPTIONS | {"header": False}
        ).items()
    }

    def replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
        for old, new in replacements:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text

    def parse(text: Column) -> Column:
        return F.from_csv(F.concat(text, F.lit(_LINE_END_SENTINEL)), schema, options)

    text = F.col("_text")
    escaped_json = F.to_json(parse(replace_all(text, _SENTINEL_ESCAPES)))
    unescaped = F.from_json(
        replace_all(escaped_json, [pair[::-1] for pair in _SENTINEL_ESCAPES[::-1]]),
        schema,
    )
    # A generator turns the fields into plain columns, so downstream filters neither re-parse them nor bloat the plan.
    record = F.inline(
        F.array(
            F.when(text.contains(_LINE_END_SENTINEL), unescaped).otherwise(parse(text))
        )
    )
    parsed_df = raw_df.filter(text != "").select(
        "*", record.alias(*columns, _CORRUPT_RECORD_COLUMN)
    )
    corrupt_record = F.when(column(_CORRUPT_RECORD_COLUMN).isNotNull(), text)
    is_data = ~F.col("_is_header")
    if folder:
        actual, expected = (
            F.array(*map(F.lower, names))
            for names in (map(column, columns), map(F.lit, header))
        )
        header_error = F.raise_error(
            F.concat(
                "_place.file", F.lit(f" has another header than the rest of {folder}.")
            )
        )
        is_data = (
            F.when(is_data, True)
            .when(corrupt_record.isNull() & (actual == expected), False)
            .otherwise(header_error)
        )
    return parsed_df.filter(is_data).select(
        *map(column, columns), corrupt_record.alias(_CORRUPT_RECORD_COLUMN), "_place"
    )


def _read_records(
    spark: SparkSession,
    path: str,
    single_line: bool,
    rejected: Collection[MalformedFile],
) -> _ParsedRecords:
    """Read the non-blank records, with normalized column names."""
    input_paths = _resolve_input_paths(spark, path, rejected)
    folder = path if is_folder(spark, path) else None
    options = _CSV_OPTIONS | _PERMISSIVE_OPTIONS | {"enforceSchema": not folder}
    reader = spark.read.options(
        **options, **(_MULTILINE_OPTIONS if input_paths and not single_line else {})
    )
    # Even if every file is rejected, the first line still provides the column names.
    header_df = reader.csv(input_paths or str(path))
    _validate_header(header_df.columns, path)
    columns = normalize_headers(header_df).columns
    if (
        columns
        and input_paths
        and not single_line
        and has_large_splittable_file(spark, input_paths)
    ):
        records_df = _parse_records(
            read_raw_records(spark, input_paths), header_df.columns, columns, folder
        )
        lineage_cols = F.col("_place.file"), F.col("_place")
    else:
        schema = StructType(
            [*header_df.schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
        )
        records_df = reader.csv(input_paths if columns else [], schema).toDF(
            *columns, _CORRUPT_RECORD_COLUMN
        )
        lineage_cols = F.col("_metadata.file_path"), F.expr(
            f"struct({_ROW_POSITION_EXPR})"
        )
    if not columns:
        return _ParsedRecords(
            records_df.filter(F.lit(False)), columns, F.lit(False), *lineage_cols
        )
    first, *others = map(quoted, columns)
    is_blank = " AND ".join(
        [rf"btrim({first}, ' \t\r') <=> ''", *(f"{name} IS NULL" for name in others)]
    )
    is_long = is_long_record(column(_CORRUPT_RECORD_COLUMN), len(columns))
    return _ParsedRecords(
        records_df.filter(is_long | ~F.expr(is_blank)), columns, is_long, *lineage_cols
    )


def find_damaged_files(
    spark: SparkSession, path: str, single_line: bool = False
) -> list[MalformedFile]:
    """Return the CSV files under ``path`` with an unclosed quote, or else a record with more fields than the header."""
    unclosed_files = find_unclosed_quotes(spark, path, single_line)
    records_df, _, is_long, file_path, _ = _read_records(
        spark, path, single_line, unclosed_files
    )
    # The count is only there because Spark disallows queries that reference just the corrupt record column.
    files_df = (
        records_df.filter(is_long)
        .groupBy(file_path)
        .agg(F.count(column(records_df.columns[0])))
    )
    return sorted([*unclosed_files, *collect_malformed_files(files_df, LONG_RECORD)])


def find_long_records(
    spark: SparkSession,
    path: str,
    single_line: bool = False,
    rejected: Collection[MalformedFile] = (),
) -> DataFrame:
    """Return the ``file``, ``first_cell`` and raw ``record`` text of each record with more fields than its header.

    Files with an unclosed quote must be listed in ``rejected``, since their record boundaries cannot be determined.
    """
    records_df, _, is_long, file_path, _ = _read_records(
        spark, path, single_line, rejected
    )
    long_records_df = records_df.filter(is_long).select(
        file_path.alias("file"),
        column(records_df.columns[0]).alias("first_cell"),
        F.regexp_replace(column(_CORRUPT_RECORD_COLUMN), r"\A\n+|\r\z", "").alias(
            "record"
        ),
    )
    # Materialize, because Spark disallows downstream queries that reference just the corrupt record column.
    return materialize(long_records_df)


def read_csv_text(
    spark: SparkSession,
    path: str,
    *,
    ordered: bool = False,
    single_line: bool = False,
    rejected: Collection[MalformedFile] | None = None,
    skip_long: bool = False,
) -> DataFrame:
    """Read a CSV file, or a folder of part files with the same header, as string columns to preserve leading zeros.

    Column names are normalized and missing-value markers become null. Records may end in LF, CRLF or a mix of both, so
    a carriage return at the very end of a record is never data. Blank lines are skipped, and short records are padded
    with nulls. ``ordered`` adds a ``row_no`` column that sorts in file order, unless the file already has one, which
    must then be an integer in every record.

    Large files are split across tasks. Because quoted fields may contain line breaks, finding record boundaries takes
    extra scans. Set ``single_line`` to skip them if no field contains a line break.

    A malformed file raises an error that names it: immediately for an unclosed quote, and at parse time for a long
    record. To skip such files instead, pass the result of :func:`find_damaged_files` as ``rejected``. With
    ``skip_long``, only the records reported by :func:`find_long_records` are dropped; the rest of their files is kept.
    """
    if rejected is None and (
        unclosed_files := find_unclosed_quotes(spark, path, single_line)
    ):
        raise MalformedFileError(unclosed_files)
    records_df, columns, is_long, file_path, position = _read_records(
        spark, path, single_line, rejected or ()
    )
    df = records_df.filter(
        ~is_long
        if skip_long
        else F.when(is_long, long_record_error(file_path)).otherwise(True)
    )
    order_cols = (
        [position.alias(ROW_ORDER_COLUMN)]
        if ordered and ROW_ORDER_COLUMN not in columns
        else []
    )
    df = _strip_trailing_cr(df.select(*map(column, columns), *order_cols), columns)
    return nullify_missing_values(
        _cast_row_numbers(df, path) if ordered and ROW_ORDER_COLUMN in columns else df
    )


def drop_file_order(df: DataFrame) -> DataFrame:
    """Drop ``row_no`` if it was generated from row positions in the input files."""
    return (
        df.drop(ROW_ORDER_COLUMN)
        if ROW_ORDER_COLUMN in columns_of_type(df, StructType)
        else df
    )


def align_row_order_types(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Convert ``row_no`` to a common type before a union, for when only some tables supply their own row numbers."""
    if len({df.schema[ROW_ORDER_COLUMN].dataType for df in tables.values()}) < 2:
        return dict(tables)
    position = F.expr(f"struct('' AS file, 0L AS block, {ROW_ORDER_COLUMN} AS row)")
    return {
        name: (
            df
            if ROW_ORDER_COLUMN in columns_of_type(df, StructType)
            else df.withColumn(ROW_ORDER_COLUMN, position)
        )
        for name, df in tables.items()
    }


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a table written by :func:`write_csv`, with the given ``columns`` as strings."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return spark.read.options(**_CSV_OPTIONS, **_MULTILINE_OPTIONS).csv(
        str(path), schema=schema
    )


def read_csv_parts(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Like :func:`read_csv`, but read only the given part files and take the column names from their header."""
    return spark.read.options(**_CSV_OPTIONS, **_MULTILINE_OPTIONS).csv(
        list(map(literal_glob, files))
    )


def write_csv(
    df: DataFrame, path: str, records_per_file: int = _RECORDS_PER_FILE
) -> None:
    """Write a new folder of CSV part files with headers, with timestamps as ``yyyy-MM-dd HH:mm:ss`` and structs as JSON."""
    serialized_df = df.withColumns(
        {
            name: column(name).cast("string")
            for name in columns_of_type(df, TimestampNTZType)
        }
        | {name: F.to_json(column(name)) for name in columns_of_type(df, StructType)}
    )
    serialized_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=records_per_file).csv(
        str(path)
    )
