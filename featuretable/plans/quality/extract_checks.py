"""Data quality checks across the extracts and on the Gold table."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretable.functions.dates import start_of_day, parse_date
from featuretable.functions.expressions import literal
from featuretable.functions.numbers import parse_number
from featuretable.operators.audit import count_violations
from featuretable.operators.combine import (
    LookupValues,
    flag_membership,
    union_with_source,
    union_all,
)
from featuretable.operators.impute import UNKNOWN, unpivot_flagged_columns
from featuretable.plans.events.surveys import LAST_SURVEY, with_health_survey_date
from featuretable.plans.facility_key import with_ccn
from featuretable.plans.measures.panel import (
    SERIES_KEY,
    union_measure_extracts,
    filter_valid_series_keys,
    parse_period_end,
    parse_measure_value,
)
from featuretable.plans.quality.roster_checks import (
    prepare_listings_for_validation,
    value_rules,
)

AUDITED_EXTRACTS = (
    "provider_info",
    "penalties",
    "health_citations",
    "survey_dates",
    "qm_claims",
    "qm_mds",
)


def count_rule_violations(
    extracts: Mapping[str, DataFrame],
    states: Collection[str],
    proportion_measures: LookupValues,
    as_of: date,
) -> DataFrame:
    """Count checked and violating rows per rule, covering roster values, proportion ranges and dates after ``as_of``."""
    cutoff = start_of_day(as_of)
    proportion = F.when(F.col("is_proportion"), parse_number("measure_value"))
    measure_rules = {
        "proportion_range": ~proportion.between(0, 1),
        "period_end_future": parse_date("period_end") > cutoff,
    }
    checks = [
        (
            prepare_listings_for_validation(extracts["provider_info"]),
            value_rules(states),
        ),
        (
            extracts["penalties"],
            {"penalty_date_future": parse_date("issued_date") > cutoff},
        ),
        (
            extracts["health_citations"],
            {"citation_date_future": parse_date("survey_date") > cutoff},
        ),
        (
            with_health_survey_date(extracts["survey_dates"]),
            {"survey_date_future": F.col(LAST_SURVEY) > cutoff},
        ),
        (
            flag_membership(
                union_measure_extracts(extracts),
                "measure_id",
                proportion_measures,
                "is_proportion",
            ),
            measure_rules,
        ),
    ]
    return union_all(count_violations(df, rules) for df, rules in checks)


def count_raw_key_variants(
    extracts: Mapping[str, DataFrame], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and ``ccn`` for each distinct raw ``provider_number``; ``group_by`` may add ``table_name``.

    Rows are aggregated first, so each raw key is normalized once rather than once per row.
    """
    raw_keys_df = union_with_source(
        {name: df.select("provider_number") for name, df in extracts.items()},
        "table_name",
    )
    return with_ccn(
        raw_keys_df.groupBy(*group_by, "provider_number").agg(
            F.count("*").alias("row_count")
        )
    )


def compute_key_coverage(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count null-key rows, orphan rows, and covered and missing facilities for each extract other than the roster."""
    row_count_exprs = (
        F.expr(f"sum(IF(table_name = {literal(name)}, row_count, 0)) AS {name}")
        for name in extracts
    )
    key_counts_df = (
        count_raw_key_variants(extracts, ["table_name"])
        .groupBy("ccn")
        .agg(*row_count_exprs)
    )
    in_roster_sql = "ccn IS NOT NULL AND provider_info > 0"
    is_orphan_sql = "ccn IS NOT NULL AND provider_info = 0"
    coverage_structs = (
        f"""struct(
            {literal(name)} AS table_name,
            coalesce(sum({name}), 0) AS row_count,
            coalesce(sum({name}) FILTER (WHERE ccn IS NULL), 0) AS keyless_rows,
            coalesce(sum({name}) FILTER (WHERE {is_orphan_sql}), 0) AS orphan_rows,
            count_if({is_orphan_sql} AND {name} > 0) AS orphan_keys,
            count_if({in_roster_sql} AND {name} > 0) AS facilities_covered,
            count_if({in_roster_sql} AND {name} = 0) AS facilities_missing)"""
        for name in extracts
        if name != "provider_info"
    )
    return key_counts_df.selectExpr(f"inline(array({', '.join(coverage_structs)}))")


def find_conflicting_periods(df: DataFrame) -> DataFrame:
    """Find periods with conflicting values for the same facility and measure, and the value that deduplication keeps.

    Rows are grouped by value first. This gives the distinct count and collapses heavily duplicated rows before the shuffle.
    """
    period_key = [*SERIES_KEY, "period_end"]
    max_row_no_by_source = {
        source: F.max(F.when(F.col("source") == source, F.col("row_no")))
        for source in ("claims", "mds")
    }
    distinct_values_df = (
        parse_measure_value(
            parse_period_end(filter_valid_series_keys(df)).filter(
                "period_end IS NOT NULL"
            )
        )
        .groupBy(*period_key, "value")
        .agg(
            F.count("*").alias("rows"),
            *(
                max_row_no.alias(source)
                for source, max_row_no in max_row_no_by_source.items()
            ),
        )
    )
    period_stats_df = distinct_values_df.groupBy(*period_key).agg(
        F.sum("rows").alias("row_count"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.expr("count(claims) > 0 AND count(mds) > 0 AS both_sources"),
        F.expr(
            "IF(count(mds) > 0, max_by(value, mds), max_by(value, claims)) AS winning_value"
        ),
    )
    return period_stats_df.filter("distinct_values > 1")


def count_defects_by_arrival(df: DataFrame) -> DataFrame:
    """Count measure rows per source and arrival date, in total and by defect type."""
    parsed_df = parse_period_end(with_ccn(df)).withColumn(
        "value", parse_number("measure_value")
    )
    return parsed_df.groupBy(
        "source", F.col("received_at").cast("date").alias("received_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(ccn IS NULL) AS keyless_rows"),
        F.expr("count_if(ccn <> provider_number) AS repaired_keys"),
        F.expr(
            "count_if(measure_value IS NOT NULL AND value IS NULL) AS unreadable_values"
        ),
        F.expr("count_if(period_end IS NULL) AS undated_rows"),
        F.expr("count_if(period_end > received_at) AS future_rows"),
    )


def summarize_imputation_by_state(
    gold_df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Report the number of imputed facilities, the fill value and its source per state and flagged Gold feature."""
    summary_df = (
        unpivot_flagged_columns(gold_df, feature_columns, ["state"])
        .groupBy("state", "feature")
        .agg(
            F.count("*").alias("facilities"),
            F.sum("was_missing").alias("imputed"),
            F.avg("was_missing").alias("imputed_share"),
            F.expr("max(value) FILTER (WHERE was_missing = 1) AS fill_value"),
        )
    )
    has_state_median = (F.col("state") != UNKNOWN) & (
        F.col("imputed") < F.col("facilities")
    )
    fill_source = F.when(has_state_median, "state").otherwise("overall")
    return summary_df.withColumn(
        "fill_source", F.when(F.isnotnull("fill_value"), fill_source)
    )
