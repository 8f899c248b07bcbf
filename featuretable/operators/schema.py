"""Schema normalization for tables with inconsistent headers."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from featuretable.functions.expressions import quoted
from featuretable.functions.headers import ColumnRole, normalize_name, resolve_roles


def normalize_headers(df: DataFrame) -> DataFrame:
    """Convert all column names to snake_case, raising ``ValueError`` if the normalized names collide."""
    names = [normalize_name(name) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"Several columns normalize to the same name: {collisions}")
    return df.toDF(*names)


def conform_schema(
    df: DataFrame,
    roles: Sequence[ColumnRole],
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename the column matched to each role to the role's standard name. Other columns pass through.

    An unmatched role becomes a null column; if the role is required, the result is empty. A column that has a
    standard name but was not selected for that role is kept as ``unused_<name>``.
    """
    matched_cols = resolve_roles(df.columns, roles, overrides)
    source_exprs = {
        role.column: (
            quoted(matched_cols[role.name])
            if matched_cols[role.name]
            else "string(NULL)"
        )
        for role in roles
    }
    unmatched_cols = [name for name in df.columns if name not in matched_cols.values()]
    source_exprs |= {
        f"unused_{name}" if name in source_exprs else name: quoted(name)
        for name in unmatched_cols
    }
    conformed_df = df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in source_exprs.items())
    )
    is_missing_required = any(
        role.required and matched_cols[role.name] is None for role in roles
    )
    return conformed_df.filter(F.lit(False)) if is_missing_required else conformed_df


def available_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that exist in ``df``, in the requested order."""
    existing_cols = set(df.columns)
    return [name for name in columns if name in existing_cols]


def select_available(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the requested order, skipping any that do not exist."""
    return df.selectExpr(*map(quoted, available_columns(df, columns)))


def columns_of_type(
    df: DataFrame, data_type: type[DataType] | tuple[type[DataType], ...]
) -> list[str]:
    """Return the names of the columns matching ``data_type``, which may be a base class such as ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def split_columns_by_type(
    df: DataFrame, exclude: Sequence[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the numeric and non-numeric column names, omitting the identifier columns in ``exclude``."""
    numeric_cols = [
        name for name in columns_of_type(df, NumericType) if name not in exclude
    ]
    return numeric_cols, [
        name for name in df.columns if name not in numeric_cols and name not in exclude
    ]
