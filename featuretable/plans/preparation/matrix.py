"""Select the Gold columns used for model training."""

from pyspark.sql import DataFrame

from featuretable.operators.impute import flag_name
from featuretable.operators.matrix import build_training_matrix
from featuretable.operators.schema import select_available, split_columns_by_type
from featuretable.plans.events.penalties import DENIAL_FLAG
from featuretable.plans.roster.cleaning import LOW_CARDINALITY_COLUMNS

TARGET = "overall_rating"


def build_model_matrix(gold_df: DataFrame) -> DataFrame:
    """Return one row per non-outlier facility with ``ccn``, scaled numeric columns and one-hot encoded categories.

    City is excluded. County and ZIP are frequency-encoded, and the survey date is represented as days since the survey.
    """
    numeric_columns, _ = split_columns_by_type(gold_df)
    features_df = select_available(
        gold_df, ["ccn", *numeric_columns, *LOW_CARDINALITY_COLUMNS]
    )
    return build_training_matrix(
        features_df, ["ccn"], flags={DENIAL_FLAG, *map(flag_name, numeric_columns)}
    )
