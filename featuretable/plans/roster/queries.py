"""Jobs that clean and encode the provider roster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featuretable.operators.clean import clean_text_columns
from featuretable.operators.encode import sweep_rare_cutoffs
from featuretable.plans.roster.cleaning import (
    FREE_TEXT_COLUMNS,
    HIGH_CARDINALITY_COLUMNS,
    LOW_CARDINALITY_COLUMNS,
    clean_listings,
    encode_locations,
    build_facilities,
    deduplicate_listings,
    standardize_categories,
)
from featuretable.plans.settings import RARE_CATEGORY_THRESHOLD
from featuretable.runtime import materialize
from featuretable.sources.sinks import publish
from featuretable.sources.tables import TableFolder


def load_facilities(tables: TableFolder, columns: Sequence[str]) -> DataFrame:
    """Load one cleaned row per facility, reading only the requested roster columns."""
    return build_facilities(
        tables.extract("provider_info"),
        columns,
        tables.states if "state" in columns else (),
    )


def clean_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the first listing for each key, clean and parse its values, and publish the roster as CSV."""
    tables = TableFolder(spark, data_dir)
    cleaned = deduplicate_listings(tables.extract("provider_info"), tables.states)
    roster = materialize(cleaned.selectExpr("row_no", "ccn", "* EXCEPT (row_no, ccn)"))
    publish({"clean_provider_info": roster}, output_dir)
    return roster.drop("received_at")


def clean_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the names and addresses of every listing so that equivalent values compare equal."""
    listings = TableFolder(spark, data_dir).extract("provider_info")
    return clean_text_columns(
        listings.select("row_no", *FREE_TEXT_COLUMNS), FREE_TEXT_COLUMNS
    )


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each listing's state code, title-case its categorical values and standardize its ownership class."""
    tables = TableFolder(spark, data_dir)
    listings = tables.extract("provider_info").select(
        "row_no", *LOW_CARDINALITY_COLUMNS
    )
    return standardize_categories(clean_listings(listings, tables.states))


def encode_high_cardinality(
    spark: SparkSession, data_dir: str, rare_cutoff: int = RARE_CATEGORY_THRESHOLD
) -> DataFrame:
    """Bucket rare counties and ZIP codes and frequency-encode both, to avoid thousands of one-hot columns."""
    locations = materialize(
        load_facilities(TableFolder(spark, data_dir), HIGH_CARDINALITY_COLUMNS)
    )
    return encode_locations(locations, rare_cutoff)


def rare_cutoff_sweep(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = (2, 5, 10, 25, 50, 100, 500),
) -> DataFrame:
    """Count the counties, ZIP codes and facilities retained at each rare-category cutoff, to help tune the cutoff."""
    locations = load_facilities(TableFolder(spark, data_dir), HIGH_CARDINALITY_COLUMNS)
    return sweep_rare_cutoffs(
        locations, HIGH_CARDINALITY_COLUMNS, cutoffs
    ).withColumnsRenamed(
        {
            "rows_kept": "facilities_kept",
            "rows_bucketed": "facilities_bucketed",
            "rows_null": "facilities_null",
        }
    )
