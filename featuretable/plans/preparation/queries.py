"""Jobs that prepare the roster and the Gold table for modelling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.operators import outliers, scale
from featuretable.operators.correlate import correlations, rank_by_target
from featuretable.operators.encode import one_hot, to_long
from featuretable.operators.folds import assign_group_folds
from featuretable.operators.impute import (
    UNKNOWN,
    fill_unknown,
    add_missing_flags,
    unpivot_flagged_columns,
    impute_by_type,
    impute_group_median,
)
from featuretable.operators.sparse import (
    active_features,
    level_dictionary,
    sparse_one_hot,
)
from featuretable.plans.gold.queries import (
    LAST_DELIVERY_DATE,
    assemble_features,
    gold_features,
)
from featuretable.plans.preparation.levels import LevelStore
from featuretable.plans.preparation.matrix import TARGET, build_model_matrix
from featuretable.plans.roster.cleaning import (
    LOW_CARDINALITY_COLUMNS,
    NUMERIC_COLUMNS,
    SPINE_COLUMNS,
    TEXT_FEATURES,
    build_facilities,
    standardize_categories,
    with_region,
)
from featuretable.plans.roster.queries import load_facilities
from featuretable.plans.settings import IMPUTED_FEATURES, RELEASE_DATE
from featuretable.runtime import materialize
from featuretable.sources.deliveries import is_received_between
from featuretable.sources.sinks import publish, write_parquet
from featuretable.sources.tables import TableFolder


def _load_imputed_roster(tables: TableFolder, accuracy: int | None) -> DataFrame:
    roster_df = materialize(load_facilities(tables, ["state", *NUMERIC_COLUMNS]))
    return impute_group_median(
        add_missing_flags(roster_df, NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
        ["state"],
        accuracy,
    )


def impute_state_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing sizes and ratings and impute them with the state median, falling back to the overall median."""
    return _load_imputed_roster(TableFolder(spark, data_dir), accuracy=None)


def approx_state_median_impute(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Impute missing sizes and ratings with approximate medians, which need fewer passes, and return long format."""
    long_df = unpivot_flagged_columns(
        _load_imputed_roster(TableFolder(spark, data_dir), accuracy),
        NUMERIC_COLUMNS,
        ["ccn", "state"],
    )
    observed_value = F.when(F.col("was_missing") == 0, F.col("value"))
    return long_df.select(
        "ccn",
        "feature",
        "state",
        observed_value.alias("observed"),
        "was_missing",
        "value",
    )


def impute_by_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing roster values, using the median for numeric columns and the mode for string columns."""
    return impute_by_type(
        materialize(load_facilities(TableFolder(spark, data_dir), SPINE_COLUMNS)),
        exclude=["ccn"],
    )


def one_hot_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode state and the categorical columns. Publish the wide table and return it in long format."""
    categories_df = standardize_categories(
        load_facilities(TableFolder(spark, data_dir), LOW_CARDINALITY_COLUMNS)
    )
    encoded_df = one_hot(materialize(categories_df), LOW_CARDINALITY_COLUMNS)
    publish({"one_hot_categories": encoded_df}, output_dir, write_parquet)
    return to_long(encoded_df, ["ccn"], "int")


def sparse_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode all text features, including city and ZIP code, as one sparse vector per facility.

    Publishes ``level_dictionary`` and ``feature_vectors``, and returns one row per non-zero vector entry.
    """
    roster_df = materialize(
        standardize_categories(
            load_facilities(TableFolder(spark, data_dir), TEXT_FEATURES)
        )
    )
    dictionary_df = materialize(level_dictionary(roster_df, TEXT_FEATURES))
    encoding_args = (roster_df, ["ccn"], TEXT_FEATURES, dictionary_df)
    publish(
        {
            "level_dictionary": dictionary_df,
            "feature_vectors": sparse_one_hot(*encoding_args),
        },
        output_dir,
        write_parquet,
    )
    return active_features(*encoding_args).withColumn(
        "vector_size", F.lit(dictionary_df.count())
    )


def encode_later_facilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = LAST_DELIVERY_DATE,
) -> DataFrame:
    """One-hot encode all text features with a persisted, append-only dictionary that keeps existing indices stable.

    If ``output_dir`` has no dictionary yet, one is first fitted on the listings received before ``training_end``.
    Returns one row per non-zero vector entry, with ``added_by`` set to ``training`` or ``later``.
    """
    tables = TableFolder(spark, data_dir)
    level_store = LevelStore(spark, output_dir)
    listings_df = tables.extract("provider_info")

    def build_text_features(df: DataFrame) -> DataFrame:
        return materialize(
            standardize_categories(build_facilities(df, TEXT_FEATURES, tables.states))
        )

    if level_store.store.current() is None:
        level_store.learn(
            "training",
            build_text_features(
                listings_df.filter(is_received_between(None, training_end))
            ),
            TEXT_FEATURES,
        )
    roster_df = build_text_features(listings_df)
    level_store.learn("later", roster_df, TEXT_FEATURES)
    return active_features(roster_df, ["ccn"], TEXT_FEATURES, level_store.dictionary())


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the roster's sizes and ratings to zero mean and unit variance, so that no feature dominates by scale."""
    return scale.standard_scale(
        materialize(load_facilities(TableFolder(spark, data_dir), NUMERIC_COLUMNS)),
        NUMERIC_COLUMNS,
    )


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop facilities with a null or IQR outlier in any size or rating, filtering one column at a time."""
    return outliers.iqr_filter(
        materialize(load_facilities(TableFolder(spark, data_dir), NUMERIC_COLUMNS)),
        NUMERIC_COLUMNS,
    )


def group_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign cross-validation folds grouped by state and by region, to measure generalization to unseen locations."""
    tables = TableFolder(spark, data_dir)
    roster_df = materialize(
        fill_unknown(with_region(load_facilities(tables, ["state"]), tables.regions))
    )
    state_folds_df = assign_group_folds(roster_df, "state", "state_fold", folds)
    return assign_group_folds(state_folds_df, "region_name", "region_fold", folds)


def out_of_fold_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale each region's numeric roster features with statistics from the other regions to avoid leakage."""
    tables = TableFolder(spark, data_dir)
    feature_columns = [name for name in NUMERIC_COLUMNS if name != TARGET]
    roster_df = with_region(
        load_facilities(tables, ["state", *feature_columns]), tables.regions
    )
    return scale.scale_out_of_fold(
        materialize(roster_df.select("ccn", "region_name", *feature_columns)),
        feature_columns,
        "region_name",
    )


def center_by_state(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Center the imputed Gold features on their state median, to compare facilities within a state."""
    gold_df = gold_features(spark, data_dir, as_of).select(
        "ccn", "state", *IMPUTED_FEATURES
    )
    peers_df = gold_df.withColumn("peer_state", F.nullif("state", F.lit(UNKNOWN)))
    return scale.center_by_group(peers_df, IMPUTED_FEATURES, ["peer_state"]).drop(
        "peer_state", *IMPUTED_FEATURES
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Correlate all numeric features on pairwise-complete observations, so that imputed values do not dilute the result."""
    return correlations(assemble_features(spark, data_dir, as_of))


def model_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Build a numeric training matrix from the Gold table. Publish the wide table and return it in long format."""
    matrix_df = build_model_matrix(gold_features(spark, data_dir, as_of))
    publish({"model_matrix": matrix_df}, output_dir, write_parquet)
    return to_long(matrix_df, ["ccn"], "double")


def model_correlations(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Compute pairwise correlations of the training matrix's features to find redundant ones."""
    return correlations(build_model_matrix(gold_features(spark, data_dir, as_of)))


def target_correlation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Rank the training features by correlation with the overall rating, and publish the full correlation matrix."""
    correlations_df = materialize(model_correlations(spark, data_dir, as_of))
    publish({"model_correlations": correlations_df}, output_dir)
    return rank_by_target(correlations_df, TARGET)
