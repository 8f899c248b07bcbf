"""Tests for the rating models: least-squares coefficients and predictions on held-out facilities."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featuretable.jobs import JOBS
from featuretable.plans.rating.models import (
    fit_linear_coefficients,
    predict_out_of_fold,
    rating_pipeline,
    with_prediction,
)
from featuretable.plans.settings import IMPUTED_FEATURES
from tests.support import assert_rows_equal, make_df, run_sql_file


def load_labelled_gold(data_dir) -> pd.DataFrame:
    gold_pdf = run_sql_file(data_dir, "gold_features")
    return gold_pdf[gold_pdf.overall_rating.between(1, 5)]


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def make_small_gold_df(spark, ratings):
    rows = [
        (str(i), "ABC"[i % 3], float(i % 7), None, float(rating))
        for i, rating in enumerate(ratings)
    ]
    gold_df = make_df(
        spark,
        "ccn string, state string, size double, qm_rating double, overall_rating double",
        rows,
    )
    return gold_df.withColumn("fold", F.col("state"))


def test_linear_model_handles_constant_all_null_and_collinear_features(spark):
    rows = [
        (rating, x, 3 * x + 1, 0.1, None)
        for rating, x in [(1.0, 0.0), (2.0, 1.0), (5.0, 2.0), (4.0, 3.0)]
    ]
    df = make_df(
        spark,
        "overall_rating double, x double, twin double, flat double, never double",
        rows,
    )
    coefficients = {
        row.term: row.coefficient
        for row in fit_linear_coefficients(df, df.columns[1:]).collect()
    }
    assert (coefficients["intercept"], coefficients["flat"], coefficients["never"]) == (
        3,
        0,
        0,
    )
    assert coefficients["x"] + coefficients["twin"] == pytest.approx(
        1.2 * np.std([0, 1, 2, 3])
    )


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    def predict_fold_a(ratings):
        return (
            predict_out_of_fold(make_small_gold_df(spark, ratings), "fold")
            .where("fold = 'A'")
            .select("ccn", "prediction")
        )

    ratings = [1 + i % 5 for i in range(30)]
    modified_ratings = [5 if i % 3 == 0 else rating for i, rating in enumerate(ratings)]
    assert_rows_equal(
        predict_fold_a(modified_ratings), predict_fold_a(ratings).collect()
    )


def test_parallel_fold_fitting_matches_sequential_fitting(spark):
    gold_df = make_small_gold_df(spark, [1 + i * i % 5 for i in range(30)])
    expected = []
    for fold in "ABC":
        model = rating_pipeline(gold_df).fit(gold_df.where(F.col("fold") != fold))
        expected += with_prediction(
            gold_df.where(F.col("fold") == fold), model
        ).collect()
    assert_rows_equal(predict_out_of_fold(gold_df, "fold"), expected)


@pytest.mark.parametrize(
    ("ratings", "expected"), [([4], [None]), ([4, 2], [2.0, 4.0]), ([3] * 6, [3.0] * 6)]
)
def test_cross_validation_with_few_or_no_training_rows(spark, ratings, expected):
    predictions_df = predict_out_of_fold(
        make_small_gold_df(spark, ratings), "fold"
    ).select("ccn", "prediction")
    assert_rows_equal(
        predictions_df, [(str(i), prediction) for i, prediction in enumerate(expected)]
    )


@pytest.mark.parametrize("job", ["rating_cv_by_state", "score_unrated_facilities"])
def test_edge_case_predictions_are_within_rating_range(spark, datasets, job):
    predictions = [
        row.prediction for row in JOBS[job](spark, str(datasets["odd"])).collect()
    ]
    assert predictions and all(1 <= prediction <= 5 for prediction in predictions)


def test_unlabelled_dataset_produces_no_predictions(spark, datasets):
    blank_dir = str(datasets["blank"])
    assert_rows_equal(
        JOBS["rating_linear_model"](spark, blank_dir),
        [(term, None, 0) for term in ["intercept", *IMPUTED_FEATURES]],
    )
    assert_rows_equal(
        JOBS["score_unrated_facilities"](spark, blank_dir).drop("ccn").distinct(),
        [(False, None, None)],
    )
    assert JOBS["rating_cv_by_region"](spark, blank_dir).count() == 0
