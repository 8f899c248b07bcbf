"""Clean and deduplicate roster listings, which may conflict, into one row per facility."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretable.functions.expressions import is_in_list
from featuretable.functions.headers import match_names
from featuretable.functions.text import recode
from featuretable.operators.clean import (
    clean_text_columns,
    parse_numbers,
    standardize_labels,
    validate_codes,
)
from featuretable.operators.dedupe import keep_first
from featuretable.operators.encode import bucket_and_frequency_encode
from featuretable.operators.impute import UNKNOWN, fill_unknown
from featuretable.operators.schema import available_columns, select_available
from featuretable.plans.facility_key import join_ccn_lookup, with_ccn
from featuretable.plans.settings import (
    OWNERSHIP_CLASSES,
    RARE_CATEGORY_THRESHOLD,
    STATE_CODES,
)
from featuretable.runtime import TableSize

BEDS = "number_of_certified_beds"
RESIDENTS = "average_number_of_residents_per_day"
RATING_COLUMNS = (
    "overall_rating",
    "staffing_rating",
    "rn_staffing_rating",
    "qm_rating",
)
RATING_RANGE = (1, 5)
NUMERIC_COLUMNS = (BEDS, RESIDENTS, *RATING_COLUMNS)
FREE_TEXT_COLUMNS = (
    "provider_name",
    "legal_business_name",
    "parent_organization_name",
    "address",
    "city",
)
CATEGORY_COLUMNS = (
    "ownership_type",
    "chain_owner",
    "in_hospital",
    "sprinkler_status",
    "resident_and_family_councils",
)
LOW_CARDINALITY_COLUMNS = ("state", *CATEGORY_COLUMNS)
HIGH_CARDINALITY_COLUMNS = ("county", "zip")
TEXT_FEATURES = (*LOW_CARDINALITY_COLUMNS, "city", *HIGH_CARDINALITY_COLUMNS)

# Roster columns included in Gold, in output order.
SPINE_COLUMNS = (
    "state",
    *NUMERIC_COLUMNS,
    *CATEGORY_COLUMNS,
    "city",
    *HIGH_CARDINALITY_COLUMNS,
)


def clean_listings(
    listings: DataFrame, states: Collection[str] = STATE_CODES
) -> DataFrame:
    """Parse numeric columns, clean text columns and validate ``state``, where present. Other columns pass through.

    Variants of the numeric columns, such as ``long_stay_qm_rating``, are also parsed.
    """
    typed = parse_numbers(
        listings, match_names(listings.columns, ["|".join(NUMERIC_COLUMNS)])
    )
    cleaned = clean_text_columns(
        typed,
        available_columns(
            listings, (*FREE_TEXT_COLUMNS, *CATEGORY_COLUMNS, *HIGH_CARDINALITY_COLUMNS)
        ),
    )
    return validate_codes(cleaned, available_columns(listings, ["state"]), states)


def deduplicate_listings(
    listings: DataFrame, states: Collection[str] = STATE_CODES
) -> DataFrame:
    """Keep and clean the first listing for each ``ccn``, without filling its nulls from later duplicates.

    Listings with a null key form a single group. Cleaning runs after deduplication, on the retained rows only.
    """
    return clean_listings(keep_first(with_ccn(listings), ["ccn"], ["row_no"]), states)


def build_facilities(
    listings: DataFrame,
    columns: Iterable[str] = SPINE_COLUMNS,
    states: Collection[str] = STATE_CODES,
) -> DataFrame:
    """Return one row per facility with ``ccn`` and the requested columns that exist in the roster."""
    columns = available_columns(listings, columns)
    roster = deduplicate_listings(
        listings.select("provider_number", "row_no", *columns), states
    )
    return select_available(roster.filter("ccn IS NOT NULL"), ["ccn", *columns])


def standardize_categories(
    roster: DataFrame, ownership_classes: Mapping[str, str] = OWNERSHIP_CLASSES
) -> DataFrame:
    """Title-case the cleaned categorical columns and map ownership labels to their canonical classes."""
    title_cased = standardize_labels(
        roster, available_columns(roster, CATEGORY_COLUMNS), "title"
    )
    return standardize_labels(
        title_cased,
        available_columns(roster, ["ownership_type"]),
        mapping=ownership_classes,
    )


def encode_locations(
    roster: DataFrame,
    rare_cutoff: int = RARE_CATEGORY_THRESHOLD,
    size: TableSize | None = None,
) -> DataFrame:
    """Bucket rare counties and ZIP codes, fill all null text with ``Unknown``, and frequency-encode the locations.

    This order ensures that a missing location never counts as rare, and that the rare and unknown buckets are each
    encoded with their total frequency.
    """
    encoded = bucket_and_frequency_encode(
        roster,
        available_columns(roster, HIGH_CARDINALITY_COLUMNS),
        rare_cutoff,
        UNKNOWN,
        size,
    )
    return fill_unknown(encoded, exclude=["ccn"])


def attach_state(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Join ``state`` from a cleaned roster; null if the key is unmatched or the roster has no ``state`` column."""
    if "state" not in roster.columns:
        return df.withColumn("state", F.lit(None).cast("string"))
    return join_ccn_lookup(df, roster.select("ccn", "state"))


def with_region(roster: DataFrame, regions: Mapping[str, str]) -> DataFrame:
    """Add ``region_name``, defaulting to ``Unknown`` for facilities without a valid state."""
    region = F.when(is_in_list("state", regions), recode("state", regions)).otherwise(
        UNKNOWN
    )
    return roster.withColumn("region_name", region)
