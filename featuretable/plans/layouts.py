"""Extract layouts: file names and the header patterns that map columns to roles."""

from dataclasses import dataclass

from featuretable.functions.headers import (
    ColumnRole,
    build_contains_all_pattern,
    exact_role,
    named,
)

# Candidate facility key column names, in priority order; any name containing "ccn" is the fallback.
KEY_COLUMN_NAMES = (
    "cms_certification_number",
    "provider_number",
    "facility_ccn",
    "cms_ccn",
    "ccn",
)
KEY_ROLE = ColumnRole("key", "provider_number", (*map(named, KEY_COLUMN_NAMES), "ccn"))

# Within a role, more specific tokens come first, so survey_date takes precedence over an earlier survey_type column.
PENALTY_ROLES = (
    KEY_ROLE,
    ColumnRole("date", "issued_date", ("date", "effective", "from", "start", "issued")),
    ColumnRole("amount", "fine_amount", ("fine", "amount", "penalty", "cmp")),
    ColumnRole("denial", "payment_denial", ("denial",)),
)
CITATION_ROLES = (
    KEY_ROLE,
    ColumnRole(
        "severity",
        "scope_severity_code",
        (build_contains_all_pattern("scope", "severity"), "^[a-z_]*severity[a-z_]*$"),
    ),
    ColumnRole("date", "survey_date", ("date", "survey", "visit")),
)
INCENTIVE_ROLES = (
    KEY_ROLE,
    ColumnRole(
        "multiplier", "incentive_multiplier", ("multiplier", "incentive"), required=True
    ),
)
MEASURE_ROLES = (
    KEY_ROLE,
    ColumnRole(
        "measure_id",
        "measure_id",
        (named("measure_id"), build_contains_all_pattern("measure", "id")),
    ),
    ColumnRole(
        "value",
        "measure_value",
        tuple(
            map(named, ("value", "rate", "score", "pct", "percent", "measure_value"))
        ),
    ),
    ColumnRole(
        "period_start",
        "period_start",
        (build_contains_all_pattern("start", "date"), "period_start$"),
    ),
    ColumnRole(
        "period_end",
        "period_end",
        (
            build_contains_all_pattern("end", "date"),
            "period_end$",
            build_contains_all_pattern("period", "date"),
        ),
    ),
)
BENCHMARK_STATISTICS = ("state_mean", "state_std", "us_mean", "us_std")

# Patterns that may match multiple columns. A later pattern applies only if no column matches an earlier one.
HEALTH_DATE_PATTERNS = (
    build_contains_all_pattern("health", "survey", "date"),
    build_contains_all_pattern("health", "date"),
)
COUNT_COLUMN_PATTERNS = ("count|complaint|revisit|deficien|tag",)


@dataclass(frozen=True)
class ExtractLayout:
    """An extract's published file name, its ``kind`` in an archive, its column roles and whether row order matters.

    ``date_names`` holds the patterns that match its date columns after they are renamed to their standard names.
    """

    file_name: str
    kind: str | None
    roles: tuple[ColumnRole, ...] = (KEY_ROLE,)
    ordered: bool = False
    date_names: tuple[str, ...] = (
        "^(issued_date|survey_date|period_start|period_end)$",
    )


LAYOUTS = {
    "provider_info": ExtractLayout(
        "NH_ProviderInfo_Sep2025.csv", "roster", ordered=True
    ),
    "penalties": ExtractLayout("NH_Penalties_Sep2025.csv", "penalties", PENALTY_ROLES),
    "survey_dates": ExtractLayout(
        "NH_SurveyDates_Sep2025.csv", "survey_dates", date_names=HEALTH_DATE_PATTERNS
    ),
    "survey_summary": ExtractLayout("NH_SurveySummary_Sep2025.csv", "survey_summary"),
    "health_citations": ExtractLayout(
        "NH_HealthCitations_Sep2025.csv", "citations", CITATION_ROLES
    ),
    "vbp_performance": ExtractLayout(
        "FY_2025_SNF_VBP_Facility_Performance.csv", "vbp", INCENTIVE_ROLES, ordered=True
    ),
    "qm_claims": ExtractLayout(
        "NH_QualityMsr_Claims_Sep2025.csv", "claims", MEASURE_ROLES, ordered=True
    ),
    "qm_mds": ExtractLayout(
        "NH_QualityMsr_MDS_Sep2025.csv", "mds", MEASURE_ROLES, ordered=True
    ),
    "state_us_averages": ExtractLayout(
        "NH_StateUSAverages_Sep2025.csv",
        None,
        tuple(map(exact_role, BENCHMARK_STATISTICS)),
        ordered=True,
    ),
}

# The extracts that have a facility key, and those that feed Gold.
KEYED_EXTRACTS = tuple(
    name for name, layout in LAYOUTS.items() if KEY_ROLE in layout.roles
)
GOLD_EXTRACTS = tuple(name for name in LAYOUTS if name != "survey_summary")
