"""Predict an activity's sport type from its speed, distance, duration and elevation gain."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.activities.records import latest_from_pages
from weirhouse.operators.features import (
    fit_standardizer,
    log_scale,
    get_standardized_names,
)
from weirhouse.storage import materialize

_FEATURE_COLUMNS = (
    "moving_time",
    "elapsed_time",
    "distance",
    "total_elevation_gain",
    "average_speed",
    "max_speed",
)


def predict_sports(responses: DataFrame, test_from: date) -> DataFrame:
    """Train on request days before `test_from` and predict the sport type of every activity."""
    split = (
        F.when(F.col("sport_type").isNull(), "unlabelled")
        .when(F.col("request_day") < test_from, "train")
        .otherwise("test")
    )
    activities = materialize(
        latest_from_pages(responses, "sport_type", *_FEATURE_COLUMNS).select(
            F.col("id").alias("activity_id"),
            split.alias("split"),
            F.col("sport_type").alias("activity_type"),
            *(log_scale(F.col(name)).alias(name) for name in _FEATURE_COLUMNS),
        )
    )
    train_df = activities.filter(F.col("split") == "train")
    if train_df.isEmpty():
        predictions = activities.withColumn(
            "predicted_type", F.lit(None).cast("string")
        )
    else:
        predictions = _fit_model(train_df).transform(activities)
    return predictions.select("activity_id", "split", "activity_type", "predicted_type")


def _fit_model(train_df: DataFrame) -> PipelineModel:
    """Fit Gaussian naive Bayes: features are near log-normal per sport, and it trains in one pass."""
    indexer = StringIndexer(inputCol="activity_type", outputCol="label").fit(train_df)
    stages = [
        fit_standardizer(train_df, _FEATURE_COLUMNS),
        VectorAssembler(
            inputCols=get_standardized_names(_FEATURE_COLUMNS), outputCol="features"
        ),
        NaiveBayes(modelType="gaussian"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))
