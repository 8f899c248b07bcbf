"""Data quality metrics. Every report has a row for each requested rule or column, even if the input is empty."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.expressions import column, literal, quoted
from featuretable.operators.combine import create_values_df, union_all

# 2**14 registers give distinct counts with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return ``rule``, ``checked`` and ``violations`` for each rule, evaluating all rules in a single scan.

    Each condition is true for rows that violate the rule. A null condition means the row lacks the rule's inputs,
    so the row is not counted as checked.
    """
    flags_df = df.select(
        *(
            is_violated.alias(f"_{position}")
            for position, is_violated in enumerate(rules.values())
        )
    )
    struct_exprs = (
        f"struct({literal(rule)} AS rule, count(_{position}) AS checked, count_if(_{position}) AS violations)"
        for position, rule in enumerate(rules)
    )
    return flags_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the rules a row violates, or null if there are none."""
    return F.nullif(
        F.concat_ws(
            ",", *(F.when(is_violated, rule) for rule, is_violated in rules.items())
        ),
        F.lit(""),
    )


def classify_parse_outcomes(
    df: DataFrame, parsed_columns: Mapping[str, Column]
) -> DataFrame:
    """Return one row per cell of the given string columns, with its parse status and, on failure, its raw value."""
    outcomes = (
        F.struct(
            F.lit(name).alias("column_name"),
            value.isNotNull().alias("is_parsed"),
            column(name).alias("cell"),
        )
        for name, value in parsed_columns.items()
    )
    cells_df = df.select(F.inline(F.array(*outcomes))).withColumn(
        "cell", F.expr("IF(is_parsed, NULL, cell)")
    )
    return union_all(
        [cells_df, create_values_df(df.sparkSession, "column_name", parsed_columns)]
    )


def summarize_parse_outcomes(
    outcomes_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``missing``, ``parsed`` and ``unreadable`` cells per column from :func:`classify_parse_outcomes`.

    ``top_unreadable`` is the most frequent unparseable value, with ties broken by ascending sort order.
    """
    counts_df = outcomes_df.groupBy(*by, "column_name", "is_parsed", "cell").count()
    return counts_df.groupBy(*by, "column_name").agg(
        F.expr("sum(IF(NOT is_parsed AND cell IS NULL, count, 0)) AS missing"),
        F.expr("sum(IF(is_parsed, count, 0)) AS parsed"),
        F.expr("sum(IF(cell IS NOT NULL, count, 0)) AS unreadable"),
        F.expr(
            "min_by(cell, struct(-count, cell)) FILTER (WHERE cell IS NOT NULL) AS top_unreadable"
        ),
    )


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``filled_rows`` and a ``distinct_estimate`` from a fixed-size HyperLogLog sketch."""
    struct_exprs = (f"""struct(
            {literal(name)} AS column_name,
            count({quoted(name)}) AS filled_rows,
            hll_sketch_estimate(hll_sketch_agg(nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL), {_HLL_LG_CONFIG_K}))
                AS distinct_estimate)""" for name in columns)
    return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
