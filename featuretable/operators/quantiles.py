"""Exact, interpolated quantiles for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task, so it is used directly only when the
largest group is small. For larger groups, each quantile is first narrowed to a bracket using sketches with bounded
rank error. Clipping the values to that bracket preserves the quantile while leaving ``percentile`` only a few
distinct values to buffer.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.expressions import column, quoted
from featuretable.functions.numbers import clip
from featuretable.operators.combine import join_group_statistics
from featuretable.operators.rollup import drop_null_keys

# Maximum number of values a task should buffer per group and column.
TASK_VALUES = 250_000

# A sketch splits the values in a bracket into this many equal-frequency steps; each cut point is off by at most one.
_GRID_STEPS = 1000
_MARGIN_STEPS = 2
# Beyond the margin, each side of a new bracket can widen by one step from rounding and one from sketch error.
_BRACKET_STEPS = 2 * (_MARGIN_STEPS + 2)


def max_group_size(df: DataFrame, by: Sequence[str] = ()) -> int:
    """Return the row count of the largest group."""
    if not by:
        return df.count()
    return (
        df.groupBy(*by).agg(F.count("*").alias("_rows")).agg(F.max("_rows")).first()[0]
        or 0
    )


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    *,
    accuracy: int | None = None,
    group_rows: int | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per non-null group with an array of quantiles for each column. Null values are ignored.

    Args:
        accuracy: If set, approximate the quantiles in a single pass with a rank error of at most ``1 / accuracy``.
        group_rows: Upper bound on the group size, if known. If omitted, group sizes are counted.
        also: Additional aliased aggregates to compute in the same pass.
    """
    valid_df = drop_null_keys(df, by)
    quoted_names = [quoted(name) for name in columns]
    probabilities_sql = f"array({', '.join(f'{float(p)!r}D' for p in probabilities)})"
    if accuracy:
        approx_exprs = (
            f"approx_percentile(double({name}), {probabilities_sql}, {accuracy}) AS {name}"
            for name in quoted_names
        )
        return valid_df.groupBy(*by).agg(*map(F.expr, approx_exprs), *also)

    max_candidates = max_group_size(valid_df, by) if group_rows is None else group_rows
    if max_candidates <= TASK_VALUES:
        exact_exprs = (
            f"percentile({name}, {probabilities_sql}) AS {name}"
            for name in quoted_names
        )
        return valid_df.groupBy(*by).agg(*map(F.expr, exact_exprs), *also)

    bracket_cols = {
        (name, p): f"_bracket_{i}_{j}"
        for i, name in enumerate(columns)
        for j, p in enumerate(probabilities)
    }
    unbounded = F.lit([float("-inf"), float("inf")])
    bracketed_df = valid_df.withColumns(dict.fromkeys(bracket_cols.values(), unbounded))
    while max_candidates > TASK_VALUES:
        bracket_aggs = (
            _narrow_bracket(column(name), p, F.col(bracket)).alias(bracket)
            for (name, p), bracket in bracket_cols.items()
        )
        bracketed_df = join_group_statistics(
            valid_df, bracketed_df.groupBy(*by).agg(*bracket_aggs), by
        )
        max_candidates = max_candidates * _BRACKET_STEPS // _GRID_STEPS

    def compute_clipped_percentile(name: str, p: float) -> Column:
        bracket = F.col(bracket_cols[name, p])
        return F.percentile(clip(column(name), bracket[0], bracket[1]), p)

    quantile_aggs = (
        F.array(*(compute_clipped_percentile(name, p) for p in probabilities)).alias(
            name
        )
        for name in columns
    )
    return bracketed_df.groupBy(*by).agg(*quantile_aggs, *also)


def _narrow_bracket(value: Column, probability: float, bracket: Column) -> Column:
    """Build an aggregate for a tighter ``[low, high]`` containing both values the quantile is interpolated from."""
    value_in_bracket = F.when(
        (value > bracket[0]) & (value < bracket[1]), value.cast("double")
    )
    fractions = F.split(
        F.lit(",".join(str(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1))), ","
    ).cast("array<double>")
    cut_points = F.approx_percentile(value_in_bracket, fractions, _GRID_STEPS)
    rank_in_bracket = (F.count(value) - 1) * probability - F.count_if(
        value <= bracket[0]
    )
    steps_per_rank = F.try_divide(F.lit(_GRID_STEPS), F.count(value_in_bracket))
    lower_index = F.floor((rank_in_bracket - 1) * steps_per_rank) - _MARGIN_STEPS
    upper_index = F.ceil((rank_in_bracket + 2) * steps_per_rank) + _MARGIN_STEPS
    previous_bracket = F.first(bracket)
    return F.array(
        F.when(
            lower_index >= 0,
            F.get(cut_points, clip(lower_index, 0, _GRID_STEPS).cast("int")),
        ).otherwise(previous_bracket[0]),
        F.when(
            upper_index <= _GRID_STEPS,
            F.get(cut_points, clip(upper_index, 0, _GRID_STEPS).cast("int")),
        ).otherwise(previous_bracket[1]),
    )


def compute_named_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Run :func:`compute_quantiles` on one column, returning one output column per key in ``probabilities``."""
    quantiles_df = compute_quantiles(
        df, [value], list(probabilities.values()), by, **options
    ).withColumnRenamed(value, "_found")
    return quantiles_df.withColumns(
        {name: F.get("_found", index) for index, name in enumerate(probabilities)}
    ).drop("_found")


def compute_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **options
) -> DataFrame:
    """Return each group's medians as a ``_medians`` array in ``columns`` order. See :func:`compute_quantiles`."""
    quantiles_df = compute_quantiles(df, columns, [0.5], by, **options)
    return quantiles_df.selectExpr(
        *by, f"array({', '.join(f'{quoted(name)}[0]' for name in columns)}) AS _medians"
    )
