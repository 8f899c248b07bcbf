"""Jobs that fit, validate and apply models of the overall rating."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.operators.folds import assign_group_folds
from featuretable.plans.gold.queries import gold_features
from featuretable.plans.preparation.matrix import TARGET
from featuretable.plans.rating.models import (
    compute_fold_errors,
    is_labelled,
    fit_linear_coefficients,
    predict_out_of_fold,
    rating_pipeline,
    with_prediction,
)
from featuretable.plans.roster.cleaning import with_region
from featuretable.plans.settings import IMPUTED_FEATURES, RELEASE_DATE
from featuretable.runtime import materialize
from featuretable.sources.filesystem import join_path
from featuretable.sources.tables import TableFolder
from featuretable.sources.versions import VersionedFolder

MODEL_NAME = "rating_model"


def rating_linear_model(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Regress the overall rating on the imputed Gold features to show how each is associated with the rating."""
    return fit_linear_coefficients(
        gold_features(spark, data_dir, as_of).filter(is_labelled()), IMPUTED_FEATURES
    )


def rating_cv_by_state(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE, folds: int = 5
) -> DataFrame:
    """Return out-of-fold predictions for rated facilities, using k-fold cross-validation grouped by state."""
    labelled = assign_group_folds(
        gold_features(spark, data_dir, as_of).filter(is_labelled()),
        "state",
        "fold",
        folds,
    )
    return predict_out_of_fold(labelled, "fold").select(
        "ccn", "state", TARGET, "fold", "prediction"
    )


def rating_cv_by_region(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Run leave-one-region-out cross-validation and compare the model's RMSE with a mean-rating baseline."""
    labelled = gold_features(spark, data_dir, as_of).filter(is_labelled())
    labelled_with_region = with_region(labelled, TableFolder(spark, data_dir).regions)
    return compute_fold_errors(
        predict_out_of_fold(labelled_with_region, "region_name"), "region_name"
    )


def score_unrated_facilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Train on all rated facilities, publish the model with its preprocessing stages, and score every facility."""
    gold = materialize(gold_features(spark, data_dir, as_of))
    labelled, model = gold.filter(is_labelled()), None
    if not labelled.isEmpty():
        with VersionedFolder(spark, output_dir).publish() as version_dir:
            rating_pipeline(gold).fit(labelled).save(join_path(version_dir, MODEL_NAME))
        model = PipelineModel.load(join_path(version_dir, MODEL_NAME))
    return with_prediction(gold, model).select(
        "ccn",
        is_labelled().alias("is_labelled"),
        F.when(is_labelled(), F.col(TARGET)).alias("label"),
        "prediction",
    )
