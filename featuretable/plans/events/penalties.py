"""Fines and payment denials."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretable.functions.codes import parse_flag
from featuretable.functions.dates import parse_date
from featuretable.functions.expressions import with_pushdown_barrier
from featuretable.functions.numbers import parse_number
from featuretable.operators.rollup import (
    roll_up_events,
    sum_or_zero,
    filter_lookback_window,
)
from featuretable.plans.facility_key import with_required_ccn

DENIAL_FLAG = "had_any_payment_denial"
PENALTY_TOTALS = {
    "penalty_events_36mo": F.sum,
    "total_fines_usd_36mo": sum_or_zero,
    DENIAL_FLAG: F.max,
}
PENALTY_CONTRIBUTION_EXPRS = (
    "1L AS penalty_events_36mo",
    "fine_amount AS total_fines_usd_36mo",
    f"is_denial AS {DENIAL_FLAG}",
)


def typed_penalties(extract: DataFrame) -> DataFrame:
    """Parse ``issued_date`` and ``fine_amount``, and add the ``is_denial`` flag."""
    with_date = extract.withColumn(
        "issued_date", with_pushdown_barrier(parse_date("issued_date"))
    )
    return with_date.withColumns(
        {
            "fine_amount": parse_number("fine_amount"),
            "is_denial": parse_flag("payment_denial"),
        }
    )


def penalty_contributions(extract: DataFrame) -> DataFrame:
    """Parse the penalties and add the input column for each aggregate in ``PENALTY_TOTALS``."""
    return typed_penalties(extract).selectExpr("*", *PENALTY_CONTRIBUTION_EXPRS)


def penalty_totals(
    extract: DataFrame, as_of: date, window_months: int, by_day: bool = False
) -> DataFrame:
    """Return the penalty count, total fines and payment denial flag for each ``ccn`` with a penalty in the window."""
    recent = filter_lookback_window(
        penalty_contributions(extract), "issued_date", as_of, window_months
    )
    return roll_up_events(
        with_required_ccn(recent), ["ccn"], PENALTY_TOTALS, "issued_date", by_day
    )
