"""Run configuration and defaults."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from featuretable.functions.date_patterns import compile_pattern
from featuretable.operators.combine import LookupValues

# As-of date of the September 2025 release of the extracts.
RELEASE_DATE = date(2025, 9, 30)

WINDOW_MONTHS = 36
RARE_CATEGORY_THRESHOLD = 50

# Postal codes of the 50 states, the District of Columbia and the five inhabited territories.
STATE_CODES = (
    "AK",
    "AL",
    "AR",
    "AS",
    "AZ",
    "CA",
    "CO",
    "CT",
    "DC",
    "DE",
    "FL",
    "GA",
    "GU",
    "HI",
    "IA",
    "ID",
    "IL",
    "IN",
    "KS",
    "KY",
    "LA",
    "MA",
    "MD",
    "ME",
    "MI",
    "MN",
    "MO",
    "MP",
    "MS",
    "MT",
    "NC",
    "ND",
    "NE",
    "NH",
    "NJ",
    "NM",
    "NV",
    "NY",
    "OH",
    "OK",
    "OR",
    "PA",
    "PR",
    "RI",
    "SC",
    "SD",
    "TN",
    "TX",
    "UT",
    "VA",
    "VI",
    "VT",
    "WA",
    "WI",
    "WV",
    "WY",
)

# Maps title-cased ownership labels to their canonical classes.
OWNERSHIP_CLASSES = {
    "Government - Federal": "Government",
    "Government - State": "Government",
    "Government - County": "Government",
    "For Profit": "For-Profit",
    "Non Profit": "Non-Profit",
}

# Gold features whose missing values are flagged and imputed.
IMPUTED_FEATURES = (
    "number_of_certified_beds",
    "average_number_of_residents_per_day",
    "penalty_events_36mo",
    "total_fines_usd_36mo",
    "days_since_last_health_survey",
    "severity_rate_per_100_beds",
    "vbp_incentive_multiplier",
    "qm_domain_z_state",
    "qm_domain_z_us",
)


@dataclass(frozen=True)
class Settings:
    """Configuration for a Gold run.

    Attributes:
        as_of: Reference date for the lookback window and survey recency.
        window_months: Lookback window for penalties and citations, in 30-day months. Column names keep the ``_36mo``
            suffix regardless of the window, so the schema stays stable for downstream consumers.
        rare_cutoff: Counties and ZIP codes with fewer facilities than this are bucketed as rare.
        lower_is_better: IDs of the measures to negate, so that higher always means better.
        states: Valid state codes.
        ownership_classes: Mapping from title-cased ownership labels to canonical classes.
        imputed: Features to flag and impute when missing; add the rating columns here to impute them too.
        zero_filled: Features to impute with 0 instead of the median, such as the penalty count.
        date_layouts: Additional date formats for all extracts, such as ``MMM d, yyyy``. Tried before the defaults.
    """

    as_of: date = field(default_factory=date.today)
    window_months: int = WINDOW_MONTHS
    rare_cutoff: int = RARE_CATEGORY_THRESHOLD
    lower_is_better: LookupValues = ()
    states: Collection[str] = STATE_CODES
    ownership_classes: Mapping[str, str] = field(default_factory=OWNERSHIP_CLASSES.copy)
    imputed: Sequence[str] = IMPUTED_FEATURES
    zero_filled: Sequence[str] = ()
    date_layouts: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.window_months < 0 or self.rare_cutoff < 0:
            raise ValueError("The window and the rare-level cutoff cannot be negative.")
        for date_format in self.date_layouts:
            compile_pattern(date_format)
