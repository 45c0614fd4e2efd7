"""Model predictions alongside the actual outcomes after the training cutoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changemill.models.cancellation import predict_cancellation_risk
from changemill.models.demand import forecast_demand
from changemill.models.recommendations import recommend_products
from changemill.models.segments import segment_customers
from changemill.models.spending import predict_spending
from changemill.sources.datasets import read_table, read_tables

SECOND_QUARTER_START = date(2025, 4, 1)

_SALES_TABLES = ("silver_orders", "silver_order_items", "silver_products")


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_QUARTER_START
) -> DataFrame:
    """Predict the cancellation probability of each order placed on or after the cutoff."""
    return predict_cancellation_risk(
        read_table(spark, data_dir, "silver_orders"), cutoff
    )


def future_customer_value(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = SECOND_QUARTER_START,
    horizon_days: int = 91,
) -> DataFrame:
    """Predict each customer's spend over ``horizon_days`` days, starting at the cutoff."""
    return predict_spending(
        read_table(spark, data_dir, "silver_orders"), cutoff, horizon_days
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_table(spark, data_dir, "silver_orders"))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_QUARTER_START
) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before the cutoff."""
    return recommend_products(*read_tables(spark, data_dir, *_SALES_TABLES), cutoff)


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 6, 17),
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily units per category for ``horizon_days`` days, starting at the cutoff."""
    return forecast_demand(
        *read_tables(spark, data_dir, *_SALES_TABLES), cutoff, horizon_days
    )
