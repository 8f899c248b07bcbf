"""Rating models and grouped cross-validation."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.operators.combine import create_values_df, union_all
from featuretable.operators.folds import list_folds
from featuretable.operators.scale import standard_scale
from featuretable.operators.schema import available_columns, split_columns_by_type
from featuretable.plans.events.penalties import DENIAL_FLAG
from featuretable.plans.preparation.matrix import TARGET
from featuretable.plans.roster.cleaning import (
    LOW_CARDINALITY_COLUMNS,
    RATING_RANGE,
    RATING_COLUMNS,
)
from featuretable.runtime import map_concurrently, materialize

# A small L2 penalty keeps the solution unique despite collinear indicators and flags.
RIDGE_PENALTY = 0.01

_LOWEST, _HIGHEST = RATING_RANGE


def is_labelled() -> Column:
    """Return whether a facility has a valid overall rating to use as a training label."""
    return F.coalesce(F.col(TARGET).between(_LOWEST, _HIGHEST), F.lit(False))


def _numeric_inputs(gold: DataFrame) -> dict[str, str]:
    """Return the model's numeric inputs as non-null SQL expressions, keyed by column name.

    Nulls and out-of-range ratings become 0. Ratings and the denial flag also get a missing indicator, so the model can
    learn its own fill value. Non-rating columns are transformed with ``asinh`` because fines and rates are heavy-tailed.
    """
    numeric_cols, _ = split_columns_by_type(gold, exclude=[TARGET])
    inputs = {}
    for name in numeric_cols:
        value = (
            f"IF({name} BETWEEN {_LOWEST} AND {_HIGHEST}, {name}, NULL)"
            if name in RATING_COLUMNS
            else f"asinh({name})"
        )
        inputs[f"{name}_input"] = f"coalesce({value}, 0D)"
        if name in (*RATING_COLUMNS, DENIAL_FLAG):
            inputs[f"{name}_absent"] = f"double({value} IS NULL)"
    return inputs


def rating_pipeline(gold: DataFrame) -> Pipeline:
    """Build a ridge regression pipeline over the Gold columns, with its preprocessing fitted on the training rows.

    State and the other categorical columns are one-hot encoded, and levels unseen in training have no effect. County
    and ZIP code are frequency-encoded. The ``prediction`` is clipped to the rating range.
    """
    inputs = _numeric_inputs(gold)
    categorical_cols = available_columns(gold, LOW_CARDINALITY_COLUMNS)
    index_cols = [f"{name}_index" for name in categorical_cols]
    vector_cols = [f"{name}_vector" for name in categorical_cols]
    inputs_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in inputs.items()
    )
    prediction_sql = f"least({_HIGHEST}D, greatest({_LOWEST}D, estimate)) AS prediction"
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {inputs_sql} FROM __THIS__"),
            StringIndexer(
                inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
            VectorAssembler(inputCols=[*inputs, *vector_cols], outputCol="features"),
            LinearRegression(
                labelCol=TARGET, predictionCol="estimate", regParam=RIDGE_PENALTY
            ),
            SQLTransformer(statement=f"SELECT *, {prediction_sql} FROM __THIS__"),
        ]
    )


def with_prediction(facilities: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the model's ``prediction``, or null if ``model`` is ``None`` because there was no training data."""
    if model is None:
        return facilities.withColumn("prediction", F.lit(None).cast("double"))
    return model.transform(facilities).select(*facilities.columns, "prediction")


def predict_out_of_fold(labelled: DataFrame, fold_col: str) -> DataFrame:
    """Add a ``prediction`` to each Gold row from a model fitted on the other folds. Models are fitted concurrently."""
    materialized = materialize(labelled)
    folds = list_folds(materialized, fold_col)
    if len(folds) < 2:
        return with_prediction(materialized, None)

    def predict_fold(test_fold: object) -> DataFrame:
        is_held_out = F.col(fold_col) == test_fold
        model = rating_pipeline(materialized.drop(fold_col)).fit(
            materialized.filter(~is_held_out)
        )
        return with_prediction(materialized.filter(is_held_out), model)

    return union_all(
        map_concurrently(materialized.sparkSession, predict_fold, folds).values()
    )


def compute_fold_errors(predictions: DataFrame, fold_col: str) -> DataFrame:
    """Return each fold's test and training row counts, model RMSE and baseline RMSE (predicting the training mean)."""
    fold_stats = materialize(
        predictions.groupBy(fold_col).agg(
            F.count("*").alias("test_rows"),
            F.sum(TARGET).alias("stars"),
            F.var_pop(TARGET).alias("variance"),
            F.expr(f"sqrt(avg(pow(prediction - {TARGET}, 2))) AS model_rmse"),
        )
    )
    total_rows, target_sum = fold_stats.agg(
        F.zeroifnull(F.sum("test_rows")), F.zeroifnull(F.sum("stars"))
    ).first()
    train_rows = total_rows - F.col("test_rows")
    bias = F.col("stars") / F.col("test_rows") - F.try_divide(
        target_sum - F.col("stars"), train_rows
    )
    return fold_stats.select(
        fold_col,
        "test_rows",
        train_rows.alias("train_rows"),
        F.sqrt(F.col("variance") + bias * bias).alias("baseline_rmse"),
        "model_rmse",
    )


def fit_linear_coefficients(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit least squares on the standardized features and return coefficients in stars per standard deviation.

    Constant features get a coefficient of 0.
    """
    training_data = materialize(labelled.select(TARGET, *features))
    variance_checks = (F.min(name) < F.max(name) for name in features)
    row_count, target_mean, *variance_flags = training_data.agg(
        F.count("*"), F.avg(TARGET), *variance_checks
    ).first()
    terms = {
        "intercept": target_mean,
        **dict.fromkeys(features, 0.0 if row_count else None),
    }
    non_constant_cols = [
        name for name, has_variance in zip(features, variance_flags) if has_variance
    ]
    if non_constant_cols:
        scaled = standard_scale(training_data, non_constant_cols).fillna(
            0.0, non_constant_cols
        )
        assembled = VectorAssembler(
            inputCols=non_constant_cols, outputCol="features"
        ).transform(scaled)
        model = LinearRegression(
            labelCol=TARGET, solver="normal", maxIter=1000, tol=1e-12
        ).fit(assembled)
        terms |= zip(non_constant_cols, model.coefficients.toArray().tolist())
    coefficients = F.map_from_arrays(
        F.lit(list(terms)), F.lit(list(terms.values())).cast("array<double>")
    )
    return create_values_df(labelled.sparkSession, "term", terms).withColumns(
        {
            "coefficient": coefficients[F.col("term")],
            "training_rows": F.lit(row_count).cast("bigint"),
        }
    )
