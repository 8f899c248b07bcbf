"""Cell-level diffs between two versions of a feature table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from featuretable.functions.expressions import quoted, string_array_sql
from featuretable.operators.impute import flag_name
from featuretable.operators.schema import columns_of_type

TOLERANCE = 1e-9


def _pack_feature_arrays(
    df: DataFrame, key: str, features: list[str], alias: str
) -> DataFrame:
    """Pack each row into a struct of three arrays indexed by feature: numbers, strings and missing-value flags."""
    all_columns = set(df.columns)
    numeric_columns = set(columns_of_type(df, NumericType))

    def build_array_sql(
        sql_type: str, names: list[str], available_columns: set[str]
    ) -> str:
        values = (
            f"{sql_type}({quoted(name) if name in available_columns else 'NULL'})"
            for name in names
        )
        return f"CAST(array({', '.join(values)}) AS ARRAY<{sql_type}>)"

    numbers_sql = build_array_sql("double", features, numeric_columns)
    texts_sql = build_array_sql("string", features, all_columns - numeric_columns)
    flags_sql = build_array_sql(
        "int", [flag_name(name) for name in features], all_columns
    )
    struct_sql = (
        f"struct({numbers_sql} AS numbers, {texts_sql} AS texts, {flags_sql} AS flags)"
    )
    return df.selectExpr(quoted(key), f"{struct_sql} AS {alias}")


def diff_cells(
    old_df: DataFrame, new_df: DataFrame, key: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per ``key`` and ``feature`` whose value differs between two tables that are unique on ``key``.

    ``change`` is ``added`` or ``removed`` if only one version has the key, and ``changed`` otherwise. Missing rows and
    columns are treated as null, and comparisons are null-safe. Numeric values are reported as ``old_number`` and
    ``new_number`` and compared with a relative ``tolerance``; other values are reported as ``old_text`` and
    ``new_text``. ``fill_only`` marks cells flagged as missing in both versions, where only the imputed value changed.
    """
    features = [
        name
        for name in dict.fromkeys([*old_df.columns, *new_df.columns])
        if name != key
    ]
    joined_df = _pack_feature_arrays(old_df, key, features, "old").join(
        _pack_feature_arrays(new_df, key, features, "new"), key, "full"
    )
    cells_df = joined_df.selectExpr(
        "*", f"posexplode({string_array_sql(features)}) AS (_place, feature)"
    ).selectExpr(
        quoted(key),
        "feature",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        *(
            f"{side}.{kind}s[_place] AS {side}_{kind}"
            for kind in ("number", "text")
            for side in ("old", "new")
        ),
        "old.flags[_place] <=> 1 AND new.flags[_place] <=> 1 AS fill_only",
    )
    return cells_df.filter(
        f"""
        NOT old_text <=> new_text OR isnull(old_number) != isnull(new_number)
        OR abs(old_number - new_number) > {float(tolerance)!r}D * greatest(1D, abs(old_number), abs(new_number))"""
    )
