"""Numeric feature preprocessing for ML models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_scale(value: Column) -> Column:
    """Return `log1p(value)` for finite, non-negative values, and null otherwise."""
    number = value.cast("double")
    return F.when((number >= 0) & (number < float("inf")), F.log1p(number))


def get_standardized_names(columns: Sequence[str]) -> list[str]:
    """Return the output column names used by `fit_standardizer`."""
    return [f"{name}_standard" for name in columns]


def fit_standardizer(training_df: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """Fit a persistable pipeline stage that converts columns to z-scores and clips outliers.

    Nulls are imputed with the mean. Constant or all-null columns become zero.
    """
    # Cast to float to drop the low-order digits, which vary with summation order.
    stats = training_df.agg(
        *(
            F.array(F.avg(name), F.stddev_pop(name)).cast("array<float>")
            for name in columns
        )
    ).first()
    scaled_exprs = (
        f"least(greatest(coalesce(({name} - {mean or 0}D) / {stddev or 1}D, 0), -4), 4) AS {output}"
        for name, output, (mean, stddev) in zip(
            columns, get_standardized_names(columns), stats
        )
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )
