"""Fit Gold's preprocessing statistics (medians, retained category levels, frequencies) and apply them to new data.

Gold computes these statistics from its current facilities, so they drift from run to run. A model trained on one Gold
table needs new facilities preprocessed with that table's statistics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretable.operators.combine import join_group_statistics
from featuretable.operators.encode import OTHER_LABEL
from featuretable.operators.impute import fill_unknown
from featuretable.operators.quantiles import compute_medians
from featuretable.operators.schema import available_columns, select_available
from featuretable.plans.gold.features import flag_and_zero_fill
from featuretable.plans.roster.cleaning import (
    HIGH_CARDINALITY_COLUMNS,
    encode_locations,
    standardize_categories,
)
from featuretable.plans.settings import Settings
from featuretable.runtime import materialize
from featuretable.sources.sinks import write_parquet, write_tables
from featuretable.sources.versions import VersionedFolder

# Stored median table -> grouping columns, in imputation order.
_MEDIAN_GROUPINGS = {"state_medians": ["state"], "overall_medians": []}


def _fill_from_stored_medians(
    df: DataFrame, medians: DataFrame, group_keys: list[str]
) -> DataFrame:
    columns = [
        name
        for name in available_columns(df, medians.columns)
        if name not in group_keys
    ]
    joined = join_group_statistics(
        df, medians.select(*group_keys, F.array(*columns).alias("_fills")), group_keys
    )
    fill_exprs = {
        name: F.coalesce(name, F.get("_fills", index))
        for index, name in enumerate(columns)
    }
    return select_available(joined.withColumns(fill_exprs), df.columns)


def fit_and_store_preprocessing(
    store: VersionedFolder, training_df: DataFrame, settings: Settings
) -> None:
    """Fit imputation and encoding statistics on assembled features and publish them as the store's current version."""
    df, imputed_columns = flag_and_zero_fill(materialize(training_df), settings)
    tables = {}
    location_columns = available_columns(df, HIGH_CARDINALITY_COLUMNS)
    encoded = encode_locations(
        df.select("ccn", *location_columns), settings.rare_cutoff
    )
    for name in location_columns:
        levels = (
            df.groupBy(name)
            .count()
            .filter(F.isnotnull(name) & (F.col("count") >= settings.rare_cutoff))
        )
        tables[f"{name}_levels"] = levels.select(name)
        tables[f"{name}_frequencies"] = encoded.select(name, f"{name}_freq").distinct()
    for table, group_keys in _MEDIAN_GROUPINGS.items():
        if imputed_columns and available_columns(df, group_keys) == group_keys:
            median_exprs = (
                F.get("_medians", index).alias(name)
                for index, name in enumerate(imputed_columns)
            )
            tables[table] = materialize(
                compute_medians(df, imputed_columns, group_keys).select(
                    *group_keys, *median_exprs
                )
            )
            df = _fill_from_stored_medians(df, tables[table], group_keys)
    with store.publish() as folder:
        write_tables(tables, folder, write_parquet)


def apply_preprocessing(
    store: VersionedFolder, assembled: DataFrame, settings: Settings
) -> DataFrame:
    """Apply Gold's preprocessing using only the stored statistics, so each row is transformed independently.

    Levels that were rare or unseen in training map to ``OTHER_LABEL``. Labels absent from training get frequency 0.
    """
    df, _ = flag_and_zero_fill(
        standardize_categories(assembled, settings.ownership_classes), settings
    )
    for table, group_keys in _MEDIAN_GROUPINGS.items():
        if (
            available_columns(df, group_keys) == group_keys
            and (medians := store.read(table)) is not None
        ):
            df = _fill_from_stored_medians(df, medians, group_keys)
    location_columns = available_columns(df, HIGH_CARDINALITY_COLUMNS)
    output_columns = [*df.columns, *(f"{name}_freq" for name in location_columns)]
    for name in location_columns:
        if (levels := store.read(f"{name}_levels")) is None:
            raise ValueError(f"{store.root} holds no levels of {name}.")
        joined = join_group_statistics(
            df, levels.withColumn("_kept", F.col(name)), [name]
        )
        df = joined.withColumn(
            name, F.when(F.isnotnull(name), F.coalesce("_kept", F.lit(OTHER_LABEL)))
        ).drop("_kept")
    df = fill_unknown(df, exclude=["ccn"])
    for name in location_columns:
        df = join_group_statistics(
            df, store.read(f"{name}_frequencies"), [name]
        ).fillna(0, [f"{name}_freq"])
    return select_available(df, output_columns)
