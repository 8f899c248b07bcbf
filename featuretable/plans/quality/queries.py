"""Data quality jobs for the extracts and the Gold table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.functions.dates import parse_date
from featuretable.functions.expressions import is_in_list
from featuretable.functions.keys import is_canonical_key
from featuretable.functions.numbers import parse_number
from featuretable.operators.audit import (
    estimate_cardinalities,
    summarize_parse_outcomes,
    classify_parse_outcomes,
)
from featuretable.operators.clean import clean_text_columns, nullify_missing_values
from featuretable.operators.combine import union_with_source
from featuretable.plans.facility_key import with_ccn
from featuretable.plans.gold.queries import gold_features
from featuretable.plans.layouts import BENCHMARK_STATISTICS, KEYED_EXTRACTS
from featuretable.plans.measures.queries import load_measure_rows
from featuretable.plans.quality.extract_checks import (
    AUDITED_EXTRACTS,
    find_conflicting_periods,
    compute_key_coverage,
    summarize_imputation_by_state,
    count_raw_key_variants,
    count_rule_violations,
)
from featuretable.plans.quality.roster_checks import (
    ACCEPTED,
    QUARANTINED,
    validate_listings,
    find_key_violations,
)
from featuretable.plans.roster.cleaning import (
    FREE_TEXT_COLUMNS,
    HIGH_CARDINALITY_COLUMNS,
    LOW_CARDINALITY_COLUMNS,
    NUMERIC_COLUMNS,
)
from featuretable.plans.settings import IMPUTED_FEATURES, RELEASE_DATE
from featuretable.runtime import materialize
from featuretable.sources.sinks import publish
from featuretable.sources.tables import TableFolder

# Extract name -> (numeric columns, date columns).
TYPED_COLUMNS = {
    "provider_info": (NUMERIC_COLUMNS, ()),
    "penalties": (("fine_amount",), ("issued_date",)),
    "survey_dates": (
        (),
        ("health_survey_date", "prior_health_survey_date", "fire_safety_survey_date"),
    ),
    "survey_summary": (
        ("deficiency_count", "complaint_count", "revisit_count"),
        ("survey_date",),
    ),
    "health_citations": ((), ("survey_date",)),
    "vbp_performance": (("performance_score", "incentive_multiplier"), ()),
    "qm_claims": (("measure_value",), ("period_start", "period_end")),
    "qm_mds": (("measure_value",), ("period_start", "period_end")),
    "state_us_averages": (BENCHMARK_STATISTICS, ()),
}


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw facility key across all extracts to its canonical six-digit form, with its row count."""
    key_variants = count_raw_key_variants(
        TableFolder(spark, data_dir).extracts(KEYED_EXTRACTS)
    )
    return key_variants.filter("provider_number IS NOT NULL").select(
        "provider_number",
        "ccn",
        "row_count",
        is_canonical_key("provider_number").alias("is_canonical"),
    )


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing, malformed and duplicate roster keys, including keys that collide after normalization."""
    return find_key_violations(TableFolder(spark, data_dir).extract("provider_info"))


def audit_rules(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Count rows with invalid sizes, ratings, states or proportions, or with future dates."""
    tables = TableFolder(spark, data_dir)
    proportion_measures = tables.measures("unit = 'proportion'")
    return count_rule_violations(
        tables.extracts(AUDITED_EXTRACTS), tables.states, proportion_measures, as_of
    )


def validate_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every listing and publish the accepted and quarantined rows as CSV, preserving their raw values."""
    tables = TableFolder(spark, data_dir)
    listings = nullify_missing_values(
        tables.table("provider_info").withColumn("delivered", F.struct("*"))
    )
    validated = validate_listings(listings, tables.states)
    results = materialize(
        validated.select("row_no", "ccn", "status", "reasons", "delivered")
    )
    outputs = {
        ACCEPTED: results.filter(F.col("status") == ACCEPTED).select(
            "delivered.*", "ccn"
        ),
        QUARANTINED: results.filter(F.col("status") == QUARANTINED).select(
            "delivered.*", "ccn", "reasons"
        ),
    }
    publish(outputs, output_dir)
    return results.drop("delivered")


def domain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's join key coverage against the roster, to explain the missing values imputed in Gold."""
    return compute_key_coverage(TableFolder(spark, data_dir).extracts(KEYED_EXTRACTS))


def parse_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse failures in each numeric and date column, and report the most frequent unparseable value."""
    tables = TableFolder(spark, data_dir)
    outcomes = {}
    for name, (numeric_cols, date_cols) in TYPED_COLUMNS.items():
        parsed = {column: parse_number(column) for column in numeric_cols} | {
            column: parse_date(column) for column in date_cols
        }
        outcomes[name] = classify_parse_outcomes(tables.extract(name), parsed)
    summary = summarize_parse_outcomes(
        union_with_source(outcomes, "table_name"), by=["table_name"]
    )
    is_date = is_in_list(
        "column_name",
        {column for _, date_cols in TYPED_COLUMNS.values() for column in date_cols},
    )
    kind = F.when(is_date, "date").otherwise("number").alias("kind")
    return summary.select(
        "table_name",
        "column_name",
        kind,
        "missing",
        "parsed",
        "unreadable",
        "top_unreadable",
    )


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each extract's key and each roster text column, to size runs and choose encodings."""
    estimates = {}
    for name, extract in TableFolder(spark, data_dir).extracts(KEYED_EXTRACTS).items():
        text_cols = (
            (*FREE_TEXT_COLUMNS, *HIGH_CARDINALITY_COLUMNS, *LOW_CARDINALITY_COLUMNS)
            if name == "provider_info"
            else ()
        )
        estimates[name] = estimate_cardinalities(
            clean_text_columns(with_ccn(extract), text_cols), ["ccn", *text_cols]
        )
    return union_with_source(estimates, "table_name").selectExpr(
        "table_name", "* EXCEPT (table_name)"
    )


def conflicting_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measure periods reported with conflicting values. A run uses only one value per period."""
    return find_conflicting_periods(load_measure_rows(TableFolder(spark, data_dir)))


def missingness_by_state(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Report the imputation rate and fill value of each imputed Gold feature by state."""
    return summarize_imputation_by_state(
        gold_features(spark, data_dir, as_of), IMPUTED_FEATURES
    )
