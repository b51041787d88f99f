"""Estimate delivery hours as a base duration scaled by order size and a per-courier effect.

The model is fitted in log space, where these factors are additive and the mean approximates the
median duration, which minimizes absolute error.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    regr_slope,
)

from tillworks.functions.columns import or_zero
from tillworks.models.fitted import FittedModel

MIN_DELIVERY_HOURS = 1 / 60
DEFAULT_DELIVERY_HOURS = 24.0
# Prior strength: at this many trips, a courier's own pace and the fleet average have equal weight.
PRIOR_TRIPS = 1


def with_load(trips: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Add ``load``, which increases from 0 towards 1 with the order's line count."""
    line_counts = order_lines.groupBy("order_id").count()
    return (
        trips.join(line_counts, "order_id", "left")
        .withColumn("load", or_zero("count") / (or_zero("count") + 10))
        .drop("count")
    )


def fit(completed_trips: DataFrame) -> FittedModel:
    """Fit the model on trips with known ``hours``."""
    log_hours = log(greatest("hours", lit(MIN_DELIVERY_HOURS)))
    mean, mean_load, slope, median = completed_trips.agg(
        avg(log_hours),
        avg("load"),
        regr_slope(log_hours, col("load")),
        percentile_approx("hours", 0.5),
    ).first()
    slope = slope or 0.0
    intercept = (
        math.log(DEFAULT_DELIVERY_HOURS) if mean is None else mean - slope * mean_load
    )
    pace = F.sum(log_hours - intercept - slope * col("load")) / (
        count("*") + PRIOR_TRIPS
    )
    return FittedModel(
        completed_trips.groupBy("email").agg(pace.alias("pace")),
        {"intercept": intercept, "slope": slope, "median": median},
    )


def predict_delivery_hours(model: FittedModel, trips: DataFrame) -> DataFrame:
    """Add ``estimated_hours``. Couriers with no history default to the fleet's average pace."""
    log_hours = (
        model.constants["intercept"]
        + model.constants["slope"] * col("load")
        + or_zero("pace")
    )
    return trips.join(model.table, "email", "left").select(
        *trips.columns, exp(log_hours).alias("estimated_hours")
    )


def compute_mae(model: FittedModel, predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error on delivered trips, for the model and for a training-median baseline."""
    return predictions.agg(
        count("hours").alias("delivered_trips"),
        avg(F.abs(col("hours") - col("estimated_hours"))).alias("error"),
        avg(F.abs(col("hours") - lit(model.constants["median"]))).alias(
            "baseline_error"
        ),
    )
