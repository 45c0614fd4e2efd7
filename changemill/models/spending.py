"""Predict customer spending as recent order rate times average order value."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import sum_or_zero
from changemill.reports.sales import get_dated_orders
from changemill.sources.scratch import materialize

_HALF_LIFE_DAYS = 30

# Priors for short histories: this many inactive days shrink the order rate toward zero, and this many average
# orders shrink the order value toward the global mean.
_PRIOR_DAYS = 30
_PRIOR_ORDERS = 5


def predict_spending(orders: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return past spend, and actual and predicted spend over the horizon, per customer with an order before the cutoff.

    To account for churn, predictions are scaled by a calibration factor learned from backtesting the same model on
    the period just before the cutoff.
    """
    backtest_cutoff = cutoff - timedelta(days=horizon_days)
    customers = materialize(
        get_dated_orders(orders)
        .groupBy("customer_id")
        .agg(
            _spending_history(cutoff, horizon_days).alias("now"),
            _spending_history(backtest_cutoff, horizon_days).alias("earlier"),
        )
        .filter("now.orders > 0"),
        "spending",
    )
    history = F.col("now")
    backtest_history = F.col("earlier")
    (avg_order_value,) = customers.agg(
        F.greatest(F.sum(history["spent"]) / F.sum(history["orders"]), F.lit(0.0))
    ).first()
    backtest_customers = customers.filter("earlier.orders > 0")
    actual, expected = backtest_customers.agg(
        F.sum(backtest_history["next"]),
        F.sum(_expected_spend(backtest_history, avg_order_value, horizon_days)),
    ).first()
    calibration_factor = actual / expected if expected and actual > 0 else 1.0
    return customers.select(
        "customer_id",
        history["spent"].alias("past_value"),
        history["next"].alias("actual_value"),
        (
            calibration_factor * _expected_spend(history, avg_order_value, horizon_days)
        ).alias("predicted_value"),
    )


def _decay_weight(age_days: Column) -> Column:
    return F.pow(0.5, age_days / _HALF_LIFE_DAYS)


def _spending_history(cutoff: date, horizon_days: int) -> Column:
    """Aggregate a customer's order history before the cutoff and their spend over the horizon starting on it."""
    age_days = F.datediff(F.lit(cutoff), "order_date")
    amount = F.col("amount")
    is_past = age_days > 0
    is_in_horizon = age_days.between(1 - horizon_days, 0)
    return F.struct(
        F.count_if(is_past).alias("orders"),
        F.sum(F.when(is_past, amount)).cast("double").alias("spent"),
        F.sum(F.when(is_past, _decay_weight(age_days))).alias("recent_orders"),
        F.max(age_days).alias("tenure"),
        sum_or_zero(F.when(is_in_horizon, amount)).cast("double").alias("next"),
    )


def _expected_spend(
    history: Column, avg_order_value: float, horizon_days: int
) -> Column:
    weighted_days = (1 - _decay_weight(history["tenure"])) * (
        _HALF_LIFE_DAYS / math.log(2)
    )
    order_rate = history["recent_orders"] / (weighted_days + _PRIOR_DAYS)
    spend_with_prior = (
        F.greatest(history["spent"], F.lit(0)) + _PRIOR_ORDERS * avg_order_value
    )
    return (
        horizon_days
        * order_rate
        * spend_with_prior
        / (history["orders"] + _PRIOR_ORDERS)
    )
