"""Build the Gold table from the domain summaries. Columns of missing domains are omitted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from featuretable.operators.combine import join_onto_spine
from featuretable.operators.impute import add_missing_flags, impute_group_median
from featuretable.operators.schema import available_columns, select_available
from featuretable.plans.events.citations import SEVERITY_RATE, with_severity_rate
from featuretable.plans.events.incentives import MULTIPLIER_COLUMN
from featuretable.plans.events.penalties import PENALTY_TOTALS
from featuretable.plans.events.surveys import (
    DAYS_SINCE_SURVEY,
    LAST_SURVEY,
    with_recency,
)
from featuretable.plans.gold.summaries import Tables, summarize_domains
from featuretable.plans.layouts import LAYOUTS
from featuretable.plans.measures.panel import SERIES_KEY, negate_lower_is_better
from featuretable.plans.measures.scores import (
    PEER_GROUP,
    SCORE_COLUMNS,
    benchmark_zscores,
    composite_scores,
    peer_zscores,
    typed_benchmarks,
)
from featuretable.plans.roster.cleaning import (
    HIGH_CARDINALITY_COLUMNS,
    SPINE_COLUMNS,
    attach_state,
    encode_locations,
    standardize_categories,
)
from featuretable.plans.settings import Settings
from featuretable.runtime import materialize, measure_size

BENCHMARKS_EXTRACT = "state_us_averages"
ASSEMBLED_COLUMNS = (
    "ccn",
    *SPINE_COLUMNS,
    *PENALTY_TOTALS,
    LAST_SURVEY,
    DAYS_SINCE_SURVEY,
    SEVERITY_RATE,
    MULTIPLIER_COLUMN,
    *SCORE_COLUMNS,
)


class MissingRosterError(ValueError):
    """Raised when a run is missing the roster, which defines the facilities to build features for."""


def require_roster(extracts: Tables) -> None:
    """Fail fast if the roster extract is missing."""
    if "provider_info" not in extracts:
        file_name = LAYOUTS["provider_info"].file_name
        raise MissingRosterError(
            f"The provider roster (provider_info, published as {file_name}) is required."
        )


def measure_zscores(
    summaries: Tables,
    benchmarks: DataFrame | None,
    settings: Settings,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Z-score each latest value against benchmarks if given, else peers. ``carry`` lists extra columns to keep."""
    latest = negate_lower_is_better(
        summaries["measures"].select(*SERIES_KEY, "value", *carry),
        settings.lower_is_better,
    )
    with_state = attach_state(latest, summaries["roster"])
    if benchmarks is None or not set(PEER_GROUP) <= set(benchmarks.columns):
        return peer_zscores(with_state)
    return benchmark_zscores(
        with_state, typed_benchmarks(benchmarks, settings.lower_is_better)
    )


def domain_features(
    summaries: Tables, benchmarks: DataFrame | None, settings: Settings
) -> dict[str, DataFrame]:
    """Derive features per ``ccn`` from each summary. Measures are scored against benchmarks if given, else peers."""
    features = dict(summaries)
    if "surveys" in summaries:
        features["surveys"] = with_recency(summaries["surveys"], settings.as_of)
    if "incentives" in summaries:
        features["incentives"] = summaries["incentives"].drop("row_no")
    if "measures" in summaries:
        features["measures"] = composite_scores(
            measure_zscores(summaries, benchmarks, settings)
        )
    return features


def assemble_features(features: Tables) -> DataFrame:
    """Left-join each domain's features onto the roster. Facilities with no match in a domain get nulls."""
    spine = select_available(
        features["roster"].filter("ccn IS NOT NULL"), ["ccn", *SPINE_COLUMNS]
    )
    # Each table has at most a million rows and is already partitioned by key, so a broadcast would only add a job.
    domain_dfs = (
        df.hint("shuffle_hash") for domain, df in features.items() if domain != "roster"
    )
    joined = join_onto_spine(spine, domain_dfs, ["ccn"])
    return select_available(
        with_severity_rate(joined) if "citations" in features else joined,
        ASSEMBLED_COLUMNS,
    )


def flag_and_zero_fill(
    df: DataFrame, settings: Settings
) -> tuple[DataFrame, list[str]]:
    """Add missing-value flags and zero-fill the columns where null means 0. Also return the flagged column names."""
    imputed_columns = [name for name in df.columns if name in settings.imputed]
    return (
        add_missing_flags(df, imputed_columns).fillna(
            0, available_columns(df, settings.zero_filled)
        ),
        imputed_columns,
    )


def complete(assembled: DataFrame, settings: Settings) -> DataFrame:
    """Standardize the categories, flag and impute missing numeric values, and encode the locations.

    Imputation runs before null strings are labelled, so ``Unknown`` is never treated as a state with its own median.
    """
    standardized = materialize(
        standardize_categories(assembled, settings.ownership_classes)
    )
    flagged, imputed_columns = flag_and_zero_fill(standardized, settings)
    size = measure_size(
        select_available(standardized, ["state", *HIGH_CARDINALITY_COLUMNS])
    )
    filled = impute_group_median(
        flagged, imputed_columns, available_columns(standardized, ["state"]), size=size
    )
    return encode_locations(filled, settings.rare_cutoff, size)


def assemble_extracts(extracts: Tables, settings: Settings) -> DataFrame:
    """Build each facility's features, before imputation, from conformed string-typed extracts keyed by name."""
    require_roster(extracts)
    return assemble_features(
        domain_features(
            summarize_domains(extracts, settings),
            extracts.get(BENCHMARKS_EXTRACT),
            settings,
        )
    )


def build_gold(extracts: Tables, settings: Settings) -> DataFrame:
    """Build the Gold table from conformed string-typed extracts keyed by name, without publishing it."""
    return complete(assemble_extracts(extracts, settings), settings)
