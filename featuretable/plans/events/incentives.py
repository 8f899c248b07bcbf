"""Value-based payment results."""

from pyspark.sql import DataFrame

from featuretable.functions.numbers import parse_number
from featuretable.operators.dedupe import keep_first
from featuretable.plans.facility_key import with_ccn

MULTIPLIER_COLUMN = "vbp_incentive_multiplier"


def first_multipliers(extract: DataFrame) -> DataFrame:
    """Return the incentive multiplier from the first row per ``ccn``, even if null. Null keys form a single group."""
    deduplicated = keep_first(
        with_ccn(extract).select("row_no", "ccn", "incentive_multiplier"),
        ["ccn"],
        ["row_no"],
    )
    return deduplicated.select(
        "row_no", "ccn", parse_number("incentive_multiplier").alias(MULTIPLIER_COLUMN)
    )
