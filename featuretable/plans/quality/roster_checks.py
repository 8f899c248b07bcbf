"""Validation rules for roster listings."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.expressions import is_in_list
from featuretable.functions.keys import is_canonical_key
from featuretable.operators.audit import broken_rules
from featuretable.operators.clean import (
    clean_text_columns,
    parse_numbers,
    standardize_labels,
)
from featuretable.plans.facility_key import join_ccn_lookup, with_ccn
from featuretable.plans.roster.cleaning import (
    BEDS,
    NUMERIC_COLUMNS,
    RATING_RANGE,
    RATING_COLUMNS,
    RESIDENTS,
)

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def prepare_listings_for_validation(listings: DataFrame) -> DataFrame:
    """Parse the numeric columns, and clean and uppercase ``state`` without validating it."""
    return standardize_labels(
        clean_text_columns(parse_numbers(listings, NUMERIC_COLUMNS), ["state"]),
        ["state"],
        "upper",
    )


def value_rules(states: Collection[str]) -> dict[str, Column]:
    """Return predicates by rule name, to apply to the output of :func:`prepare_listings_for_validation`.

    Each predicate is true when its rule is violated and null when an input value is missing.
    """
    beds, residents = F.col(BEDS), F.col(RESIDENTS)
    return {
        "beds_negative": beds < 0,
        "residents_negative": residents < 0,
        "residents_over_beds": residents > beds,
        **{
            f"{rating}_range": ~F.col(rating).between(*RATING_RANGE)
            for rating in RATING_COLUMNS
        },
        "state_invalid": F.when(F.isnotnull("state"), ~is_in_list("state", states)),
    }


def _with_key_stats(listings: DataFrame) -> DataFrame:
    """Add ``ccn`` and, for non-null keys, the per-key stats ``ccn_rows``, ``ccn_spellings`` and ``first_row_no``."""
    key_variants = listings.groupBy("provider_number").agg(
        F.count("*").alias("rows"), F.min("row_no").alias("row_no")
    )
    key_stats = (
        with_ccn(key_variants)
        .groupBy("ccn")
        .agg(
            F.sum("rows").alias("ccn_rows"),
            F.count("*").alias("ccn_spellings"),
            F.min("row_no").alias("first_row_no"),
        )
    )
    return join_ccn_lookup(with_ccn(listings), key_stats)


def find_key_violations(listings: DataFrame) -> DataFrame:
    """Return one row per listing and key violation: ``no_key``, ``not_six_digits`` or ``repeated``."""
    violations = F.array(
        F.when(F.isnull("ccn"), "no_key").when(
            ~is_canonical_key("provider_number"), "not_six_digits"
        ),
        F.when(F.col("ccn_rows") > 1, "repeated"),
    )
    is_first_occurrence = F.col("row_no").eqNullSafe(F.col("first_row_no"))
    return (
        _with_key_stats(listings)
        .withColumns({"problem": F.explode(violations), "is_kept": is_first_occurrence})
        .filter("problem IS NOT NULL")
        .select(
            "row_no",
            "problem",
            "provider_number",
            "ccn",
            "ccn_rows",
            "ccn_spellings",
            "is_kept",
        )
    )


def validate_listings(listings: DataFrame, states: Collection[str]) -> DataFrame:
    """Add ``ccn``, rejection ``reasons`` and ``status``: quarantined if any rule is violated, otherwise accepted."""
    rules = value_rules(states)
    reasons = broken_rules(
        {
            "bad_key": ~is_canonical_key("provider_number"),
            "repeated_key": F.col("row_no") > F.col("first_row_no"),
            "negative_size": rules["beds_negative"] | rules["residents_negative"],
            "residents_over_beds": rules["residents_over_beds"],
            "rating_range": reduce(
                or_, (rules[f"{rating}_range"] for rating in RATING_COLUMNS)
            ),
            "invalid_state": rules["state_invalid"],
        }
    )
    validated = prepare_listings_for_validation(_with_key_stats(listings)).withColumn(
        "reasons", reasons
    )
    return validated.withColumn(
        "status", F.when(F.isnull("reasons"), ACCEPTED).otherwise(QUARANTINED)
    )
