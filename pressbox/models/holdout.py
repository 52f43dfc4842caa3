"""Holdout evaluation: train on earlier seasons and test on the latest one."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.columns import null_to_zero
from pressbox.sources import tables

logger = logging.getLogger(__name__)


def is_test_season(examples: DataFrame) -> Column:
    """Return an `is_test` column that is true for the latest `season` in `examples`."""
    latest_season = examples.agg(F.max("season")).first()[0]
    return (F.col("season") == F.lit(latest_season)).alias("is_test")


def write_error_metrics(
    test_df: DataFrame,
    label_col: str,
    prediction: Column,
    baseline: float,
    output_dir: str,
) -> None:
    """Write the mean squared errors of `prediction` and a constant `baseline` to `metrics`.

    Each row is weighted by `count`, the number of examples it represents.
    """

    def mean_squared_error(predicted: Column) -> Column:
        squared_error = (predicted - F.col(label_col).cast("double")) ** 2
        return F.sum(squared_error * F.col("count")) / F.sum("count")

    metrics = test_df.agg(
        null_to_zero(F.sum("count")).alias("test_rows"),
        mean_squared_error(prediction).alias("test_error"),
        mean_squared_error(F.lit(baseline)).alias("baseline_error"),
    )
    saved_metrics = tables.save(metrics, output_dir, "metrics")
    if logger.isEnabledFor(logging.INFO):
        logger.info("Predicting %s: %s", label_col, saved_metrics.first().asDict())
