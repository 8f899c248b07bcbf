"""Parse a CSV archive: a table with one row per file, holding ``file_id``, ``kind`` and the raw text in ``content``.

Each file is parsed in the JVM using its own header. Headers are never collected to the driver, so there is no limit on
the number of files or distinct schemas. Each file is stored as a single value, which limits it to 2 GB. Only the
records of large files are ever shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.csv_text import (
    extract_first_record,
    has_wider_record,
    split_fields,
    split_records,
)
from featuretable.functions.expressions import (
    with_pushdown_barrier,
    literal,
    in_list_sql,
    quoted,
)
from featuretable.functions.headers import (
    ColumnRole,
    normalize_names_column,
    resolve_roles_column,
)
from featuretable.functions.text import NULL_VALUES
from featuretable.operators.clean import nullify_missing_values
from featuretable.operators.rollup import drop_null_keys
from featuretable.runtime import materialize_table

STATUS_LOADED = "loaded"

# Files above this size are split into chunks of records and repartitioned across tasks.
LARGE_FILE_BYTES = 2**20
CHUNK_RECORDS = 2000


def _with_header(files: DataFrame) -> DataFrame:
    files_with_header = files.withColumn(
        "_record", extract_first_record("content")
    ).withColumn("header", split_fields("_record"))
    return files_with_header.withColumn(
        "column_names", normalize_names_column("header")
    ).drop("_record")


def list_header_columns(archive: DataFrame) -> DataFrame:
    """Return one row per file and header column, with its normalized name and whether that name collides in the file."""
    return _with_header(archive).selectExpr(
        "file_id",
        """inline(transform(column_names, (name, i) -> struct(
            i + 1 AS column_no,
            header[i] AS raw_name,
            name AS column_name,
            size(array_remove(column_names, name)) < size(column_names) - 1 AS collides)))""",
    )


def parse_files(archive: DataFrame) -> DataFrame:
    """Add each file's ``column_names``, its ``records`` (still quoted) and its ``status``.

    The status is ``loaded`` for a valid file, otherwise the first failed check: ``no_header``, ``name_collision``
    (duplicate normalized column names) or ``long_record`` (a record with more fields than the header).
    """
    status = (
        F.when(F.isnull("header"), "no_header")
        .when(
            F.expr("size(array_distinct(column_names)) < size(column_names)"),
            "name_collision",
        )
        .when(has_wider_record("content", F.size("header")), "long_record")
        .otherwise(STATUS_LOADED)
    )
    data_records = F.expr("slice(_lines, 2, size(_lines))")
    return (
        _with_header(archive)
        .withColumn("status", with_pushdown_barrier(status))
        .withColumn("_lines", split_records("content"))
        .withColumns(
            {"records": data_records, "_is_large": _is_large(), "_skipped": F.lit(0)}
        )
        .drop("header", "_lines")
    )


def _is_large() -> Column:
    return F.expr(f"coalesce(octet_length(content) > {LARGE_FILE_BYTES}, false)")


def repartition_large_files(files: DataFrame) -> DataFrame:
    """Split each large valid file into one row per chunk and repartition the chunks for parallel parsing."""
    offsets_sql = f"sequence(0, IF(status = {literal(STATUS_LOADED)}, greatest(size(records) - 1, 0), 0), {CHUNK_RECORDS})"
    chunk_sql = f"struct(start AS _skipped, slice(records, start + 1, {CHUNK_RECORDS}) AS records)"
    chunked = files.filter("_is_large").selectExpr(
        "* EXCEPT (_skipped, records)",
        f"inline(transform({offsets_sql}, start -> {chunk_sql}))",
    )
    return files.filter("NOT _is_large").unionByName(
        chunked.repartition("file_id", "_skipped")
    )


def materialize_files(files: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize parsed files so they can be reused without rereading the archive, and repartition the large ones."""
    materialized = materialize_table(files, [*partition_by, "_is_large"])
    return (
        materialized
        if materialized.filter("_is_large").isEmpty()
        else repartition_large_files(materialized)
    )


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Return the files that parsed successfully."""
    return files.filter(F.col("status") == STATUS_LOADED)


def filter_invalid_files(files: DataFrame) -> DataFrame:
    """Return the rejected files, with the reason in ``status``."""
    return files.filter(F.col("status") != STATUS_LOADED).drop(
        "column_names", "records", "_is_large", "_skipped"
    )


def _resolve_role_indexes(files: DataFrame, roles: Sequence[ColumnRole]) -> DataFrame:
    """Add the index of each role's source column under the role's standard column name, or null if unresolved."""
    if not roles:
        return files
    index_exprs = {
        role.column: f"int(array_position(column_names, _roles[{literal(role.name)}])) - 1"
        for role in roles
    }
    resolved = files.withColumn(
        "_roles", with_pushdown_barrier(resolve_roles_column("column_names", roles))
    )
    indexed = resolved.withColumns(
        {name: F.expr(index_expr) for name, index_expr in index_exprs.items()}
    )
    return drop_null_keys(indexed, [role.column for role in roles if role.required])


def read_records(
    files: DataFrame,
    roles: Sequence[ColumnRole] = (),
    carry: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per record in the valid files, with its raw ``cells`` and a string column for each role.

    Roles are resolved once per file. Unresolved roles, missing-value markers and fields past the end of a short
    record are read as null. ``carry`` lists extra columns of ``files`` to pass through. With ``keep_empty``, a
    header-only file yields one record of nulls with ``record_no`` 0.
    """
    passthrough_cols = ["file_id", "kind", *carry]
    role_cols = [role.column for role in roles]
    # With an inner explode, Spark would infer a filter on the array and split each file again to evaluate it.
    lines = _resolve_role_indexes(filter_valid_files(files), roles).select(
        *passthrough_cols,
        *role_cols,
        "_skipped",
        F.posexplode_outer("records").alias("_index", "_line"),
    )
    if not keep_empty:
        lines = lines.filter("_index IS NOT NULL")
    records = lines.withColumn(
        "cells", with_pushdown_barrier(split_fields("_line"))
    ).selectExpr(
        *passthrough_cols,
        "coalesce(_skipped + _index + 1, 0) AS record_no",
        "cells",
        *(f"get(cells, {name}) AS {name}" for name in map(quoted, role_cols)),
    )
    return nullify_missing_values(records, role_cols)


def read_cells(
    files: DataFrame,
    names: Column | None = None,
    roles: Sequence[ColumnRole] = (),
    carry: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Unpivot to one row per record and column, with ``column_no``, ``column_name``, ``cell`` and the role columns.

    ``names`` selects columns from a file's ``column_names`` and defaults to all of them. If it selects none, each
    record still yields one row, with null ``column_no``, ``column_name`` and ``cell``.
    """
    files_with_columns = files.withColumn(
        "_names", F.col("column_names") if names is None else names
    ).withColumn(
        "_columns",
        F.expr(
            """transform(_names, name ->
            struct(int(array_position(column_names, name)) AS column_no, name AS column_name))"""
        ),
    )
    records = read_records(files_with_columns, roles, [*carry, "_columns"], keep_empty)
    cells = records.selectExpr("*", "inline_outer(_columns)").withColumn(
        "cell", F.expr("get(cells, column_no - 1)")
    )
    return nullify_missing_values(cells.drop("cells", "_columns"), ["cell"])


def read_named_records(files: DataFrame, roles: Sequence[ColumnRole] = ()) -> DataFrame:
    """Like :func:`read_records`, but with ``cells`` as a map keyed by normalized name, so mixed schemas fit one table."""
    records = read_records(files, roles, ["column_names"])
    cell_sql = "get(cells, i)"
    values_sql = f"transform(column_names, (name, i) -> IF({in_list_sql(cell_sql, NULL_VALUES)}, NULL, {cell_sql}))"
    return records.withColumn(
        "cells", F.expr(f"map_from_arrays(column_names, {values_sql})")
    ).drop("column_names")
