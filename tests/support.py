"""Test helpers for comparing results and writing small input tables."""

import contextlib
import csv
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featuretable.expected_sql import build_statement
from featuretable.sources.tables import SCHEMAS

TOLERANCE = 1e-9

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame has exactly the expected rows, in any order and within floating-point tolerance."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} / {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(actual.columns, actual_row, expected_row, strict=True)
            if not _values_match(a, b)
        }
        assert (
            not mismatches
        ), f"(found, expected) in row {actual_row[:3]}: {mismatches}"


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that a DataFrame's columns, types and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = (str(sql_type).lower() for sql_type in expected.types)
        assert actual.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert_rows_equal(actual, expected.fetchall())


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows as a Parquet file with the schema of the named input table. Missing fields are written as null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def run_sql_file(data_dir: Path, name: str) -> pd.DataFrame:
    """Run one of the library's SQL files in DuckDB and return the result as a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_statement(name)).df()


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame, using Arrow to avoid starting Python workers to read the rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_csv_folder(folder: str | Path) -> list[dict[str, str]]:
    """Read a folder of CSV part files with header rows, without using Spark."""
    records = []
    for part_file in sorted(Path(folder).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under a folder, keyed by relative path and excluding Hadoop checksums."""
    files = (
        path for path in folder.rglob("*") if path.is_file() and path.suffix != ".crc"
    )
    return {path.relative_to(folder).as_posix(): path.read_bytes() for path in files}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
