"""Forecast daily demand per category: shop-wide trend and weekly seasonality, times the category's weekday share.

A single category's daily series is too noisy to show a trend, so trend and seasonality are fitted on
the total across categories. The full history is used, with exponentially decaying weights.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
)

from tillworks.functions.columns import or_zero
from tillworks.operators import catalog, orders, sales
from tillworks.session import materialize
from tillworks.sources.tables import Shop

TREND_HALF_LIFE_WEEKS = 8
SHARE_HALF_LIFE_DAYS = 56


def backtest_forecast(shop: Shop, horizon: int = 14) -> DataFrame:
    """Forecast each category's last ``horizon`` days from all earlier days and return forecasts with actuals.

    ``baseline_units`` is a seasonal naive forecast that repeats the last week of training data.
    """
    forecast_start = date_sub(orders.latest_order_date(shop), horizon - 1)
    # Day 0 is the first forecast day. Days without order lines have no row.
    daily_units = materialize(
        sales.compute_daily_units(shop)
        .join(catalog.get_distinct_links(shop), "product_id")
        .groupBy("category_id", "order_date")
        .agg(F.sum("units").alias("units"))
        .select(
            "category_id", datediff("order_date", forecast_start).alias("day"), "units"
        )
    )
    history = daily_units.where("day < 0").withColumn(
        "units", col("units").cast("double")
    )
    # Safe to collect: one row per day with sales, regardless of shop size.
    daily_totals = np.array(
        sorted(history.groupBy("day").agg(F.sum("units")).collect()), float
    ).reshape(-1, 2)
    days = daily_totals[:, 0].astype(int)
    totals = daily_totals[:, 1]

    last_week = history.where("day >= -7").select(
        "category_id", _weekday(), col("units").alias("baseline_units")
    )
    forecast = (
        or_zero("share")
        * lit(_forecast_daily_totals(days, totals, horizon))[col("day")]
    )
    return (
        catalog.categories(shop)
        .select("category_id", explode(sequence(lit(0), lit(horizon - 1))).alias("day"))
        .select("*", _weekday(), date_add(forecast_start, "day").alias("order_date"))
        .dropna(subset="order_date")
        .join(daily_units.where("day >= 0"), ["category_id", "day"], "left")
        .join(
            _compute_weekday_shares(history, days, totals),
            ["category_id", "weekday"],
            "left",
        )
        .join(last_week, ["category_id", "weekday"], "left")
        .select(
            "category_id",
            "order_date",
            or_zero("units").alias("actual_units"),
            greatest(forecast, lit(0.0)).alias("forecast_units"),
            or_zero("baseline_units"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the baseline."""
    return forecasts.agg(
        F.sum(F.abs(col("actual_units") - col("forecast_units"))).alias("error"),
        F.sum(F.abs(col("actual_units") - col("baseline_units"))).alias(
            "baseline_error"
        ),
    )


def _weekday() -> Column:
    return pmod("day", lit(7)).alias("weekday")


def _compute_weekday_shares(
    history: DataFrame, days: np.ndarray, totals: np.ndarray
) -> DataFrame:
    """Compute each category's ``share`` of shop-wide units per weekday, as a ratio of weighted sums.

    A category's seven shares are shrunk towards their mean by the fraction of variance due to noise.
    Most categories therefore follow shop-wide seasonality, while those with set delivery days keep their own.
    """
    latest_day = int(days.max(initial=-1))
    weighted_totals = totals * 0.5 ** ((latest_day - days) / SHARE_HALF_LIFE_DAYS)
    shop_sum, shop_squares = (
        lit(np.bincount(days % 7, values, 7).astype(float).tolist())[col("weekday")]
        for values in (weighted_totals, weighted_totals**2)
    )
    weight = F.pow(0.5, (latest_day - col("day")) / SHARE_HALF_LIFE_DAYS)
    units = weight * col("units")
    shop_units = weight * col("total")
    weighted_sums = (
        history.join(history.groupBy("day").agg(F.sum("units").alias("total")), "day")
        .groupBy("category_id", _weekday())
        .agg(
            F.sum(units).alias("sum"),
            F.sum(units * units).alias("squares"),
            F.sum(units * shop_units).alias("products"),
        )
    )
    weekdays = (
        history.select("category_id")
        .distinct()
        .withColumn("weekday", explode(lit(list(range(7)))))
    )
    ratio = coalesce(try_divide("sum", shop_sum), lit(0.0))
    noise_var = try_divide(
        col("squares") - 2 * ratio * col("products") + ratio**2 * shop_squares,
        shop_sum**2,
    )
    # Each window partition has only seven rows, one per weekday.
    category_window = Window.partitionBy("category_id")
    sum_sq_deviations = F.sum((ratio - col("mean")) ** 2).over(category_window)
    reliability = greatest(
        1 - try_divide(F.sum(noise_var).over(category_window), sum_sq_deviations),
        lit(0),
    )
    return (
        weekdays.join(weighted_sums, ["category_id", "weekday"], "left")
        .fillna(0.0)
        .withColumn(
            "mean",
            try_divide(
                F.sum("sum").over(category_window), lit(float(weighted_totals.sum()))
            ),
        )
        .select(
            "category_id",
            "weekday",
            (col("mean") + reliability * (ratio - col("mean"))).alias("share"),
        )
    )


def _forecast_daily_totals(
    days: np.ndarray, totals: np.ndarray, horizon: int
) -> list[float]:
    """Forecast daily totals by fitting a weighted Theil-Sen trend to weekly totals and applying weekday seasonality.

    Medians make the trend robust to outliers such as sales spikes and bulk orders.
    """
    weeks, week_indices = np.unique(days // 7, return_inverse=True)
    units_by_week = np.zeros((len(weeks), 7))
    units_by_week[week_indices, days % 7] = totals
    has_sales = units_by_week.sum(axis=1) > 0
    if not has_sales.any():
        return [0.0] * horizon
    weeks = weeks[has_sales]
    units_by_week = units_by_week[has_sales]
    weekly_totals = units_by_week.sum(axis=1)
    weights = 0.5 ** ((weeks[-1] - weeks) / TREND_HALF_LIFE_WEEKS)
    slope = 0.0
    if len(weeks) > 3:
        i, j = np.triu_indices(len(weeks), 1)
        slope = _weighted_median(
            (weekly_totals[j] - weekly_totals[i]) / (weeks[j] - weeks[i]),
            weights[i] * weights[j],
        )
    level = _weighted_median(weekly_totals - slope * weeks, weights)
    seasonality = np.average(
        units_by_week / weekly_totals[:, None], axis=0, weights=weights
    )
    return [
        float(max(level + slope * (step // 7), 0) * seasonality[step % 7])
        for step in range(horizon)
    ]


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
