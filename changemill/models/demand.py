"""Forecast daily units per category as the product of overall trend, weekday seasonality and category share."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import sum_or_zero
from changemill.reports.sales import get_dated_orders, get_sales_lines
from changemill.sources.scratch import materialize

_BASELINE_DAYS = 28

# The full history is used, with exponentially decaying weights that halve every quarter.
_HALF_LIFE_DAYS = 91

# Ridge penalty on the slope, equivalent to about a month of flat data, so a short series cannot yield an extreme trend.
_SLOPE_PENALTY = 2_000


def forecast_demand(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
    horizon_days: int,
) -> DataFrame:
    """Return actual, baseline (prior four-week mean) and forecast units per category and day from the cutoff.

    A single category's daily sales are too noisy to show a trend or weekly seasonality, so both are fitted to the
    daily totals across all categories. Only those totals, one row per day, are collected to the driver.
    """
    day = F.col("day")
    daily_sales = materialize(
        get_sales_lines(get_dated_orders(orders), items, products)
        .filter("category IS NOT NULL")
        .groupBy("category", F.datediff("order_date", F.lit(cutoff)).alias("day"))
        .agg(F.sum("quantity").alias("units")),
        "demand",
    )
    past_days, totals = np.array(
        daily_sales.filter(day < 0).groupBy("day").sum("units").collect() or [(-1, 0)]
    ).T
    series = np.bincount(past_days - past_days.min(), totals, -past_days.min())
    weights = 0.5 ** (np.arange(len(series), 0, -1) / _HALF_LIFE_DAYS)
    forecast_factors = _extrapolate(series, weights, horizon_days) / (
        series @ weights or 1
    )

    weighted_units = sum_or_zero(
        F.when(day < 0, F.col("units") * F.pow(0.5, -day / _HALF_LIFE_DAYS))
    )
    recent_units = sum_or_zero(F.when(day.between(-_BASELINE_DAYS, -1), F.col("units")))
    horizon_actuals = F.collect_list(
        F.when(day.between(0, horizon_days - 1), F.struct("day", "units"))
    )
    return (
        daily_sales.groupBy("category")
        .agg(
            F.min(day).alias("first_day"),
            weighted_units.alias("weighted_units"),
            (recent_units / _BASELINE_DAYS).alias("baseline_units"),
            F.map_from_entries(horizon_actuals).alias("actual"),
        )
        .filter("first_day < 0")
        .select("*", F.posexplode(F.lit(forecast_factors)).alias("day", "factor"))
        .select(
            "category",
            F.date_add(F.lit(cutoff), day).alias("forecast_date"),
            F.zeroifnull(F.try_element_at("actual", day)).alias("actual_units"),
            "baseline_units",
            F.greatest(F.col("weighted_units") * F.col("factor"), F.lit(0)).alias(
                "forecast_units"
            ),
        )
    )


def _extrapolate(
    series: np.ndarray, weights: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Extrapolate a daily series using a weighted fit of a linear trend and weekly seasonality."""
    past_days = np.arange(-len(series), 0)
    future_days = np.arange(horizon_days)
    mean_day = np.average(past_days, weights=weights)
    level = np.average(series, weights=weights)
    slope = (
        weights
        @ ((past_days - mean_day) * series)
        / (weights @ (past_days - mean_day) ** 2 + _SLOPE_PENALTY)
    )

    def predict_trend(day_offsets: np.ndarray) -> np.ndarray:
        return (level + slope * (day_offsets - mean_day)).clip(min=0)

    actual, expected = (
        np.bincount(past_days % 7, weights * units, 7) + 1
        for units in (series, predict_trend(past_days))
    )
    return predict_trend(future_days) * (actual / expected)[future_days % 7]
