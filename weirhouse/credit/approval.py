"""Logistic regression model that predicts the approval probability of a credit application."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    FeatureHasher,
    SQLTransformer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.text import normalize_text
from weirhouse.operators.documents import with_json
from weirhouse.operators.features import (
    fit_standardizer,
    log_scale,
    get_standardized_names,
)
from weirhouse.storage import cached

_METADATA_TYPE = "struct<score:double,income:double,channel:string,employment:string>"
_NUMERIC_FEATURES = ["score", "income", "requested_amount", "interest_rate"]
_CATEGORICAL_FEATURES = ["channel", "employment", "product_type", "bank_name"]


def approval_label() -> Column:
    """Return 1 for an approved application, 0 for a rejected one, and null otherwise."""
    return F.when(F.col("status") == "approved", 1).when(
        F.col("status") == "rejected", 0
    )


def approval_split(test_from: date) -> Column:
    """Return the split: `open` if unlabeled, `train` if created before `test_from`, else `test`."""
    return (
        F.when(approval_label().isNull(), "open")
        .when(F.col("created_date") < test_from, "train")
        .otherwise("test")
    )


def train_approval_model(
    applications: DataFrame, products: DataFrame, model_path: str, test_from: date
) -> PipelineModel:
    """Fit the model on the `train` split of one snapshot and save it to a new path."""
    train_applications = applications.filter(approval_split(test_from) == "train")
    training_data = _with_features(train_applications, products).select(
        approval_label().alias("label"), *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES
    )
    with cached(training_data):
        model = Pipeline(stages=_build_pipeline_stages(training_data)).fit(
            training_data
        )
    model.save(model_path)
    return model


def score_applications(
    applications: DataFrame, products: DataFrame, model: PipelineModel
) -> DataFrame:
    """Score each application, returning `app_id, status, created_date, approval_probability`."""
    predictions = model.transform(_with_features(applications, products))
    return predictions.select(
        "app_id", "status", "created_date", "approval_probability"
    )


def _with_features(applications: DataFrame, products: DataFrame) -> DataFrame:
    return (
        with_json(applications, "details", F.col("metadata"), _METADATA_TYPE)
        .select("*", "details.*")
        .join(products.drop("dt"), "product_id", "left")
        .withColumns({name: log_scale(F.col(name)) for name in _NUMERIC_FEATURES})
        .withColumns(
            {name: normalize_text(F.col(name)) for name in _CATEGORICAL_FEATURES}
        )
    )


def _build_pipeline_stages(training_data: DataFrame) -> list:
    if training_data.isEmpty():
        return [
            SQLTransformer(
                statement="SELECT *, 0.5D AS approval_probability FROM __THIS__"
            )
        ]
    return [
        fit_standardizer(training_data, _NUMERIC_FEATURES),
        # Hashing needs no vocabulary, so the model stays small and handles unseen categories.
        FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES, outputCol="categories", numFeatures=256
        ),
        VectorAssembler(
            inputCols=[*get_standardized_names(_NUMERIC_FEATURES), "categories"],
            outputCol="inputs",
        ),
        # Constant features, such as unused hash buckets, would make the normal equations singular.
        VarianceThresholdSelector(featuresCol="inputs", outputCol="features"),
        # Iteratively reweighted least squares (IRLS) converges in a few passes over the data.
        GeneralizedLinearRegression(
            family="binomial",
            regParam=0.01,
            tol=1e-3,
            predictionCol="approval_probability",
        ),
    ]
