"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.functions.money import total
from changemill.reports.sales import get_dated_orders
from changemill.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "orders", "spend")


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's RFM metrics and one-based segment, clustering on standardized log-transformed metrics."""
    aggregations = [
        F.unix_date(F.max("order_date")).alias("last_day"),
        F.count("*").alias("orders"),
        total("amount").alias("spend"),
    ]
    totals = materialize(
        get_dated_orders(orders).groupBy("customer_id").agg(*aggregations), "measures"
    )
    (latest_day,) = totals.agg(F.max("last_day")).first()
    recency = ((latest_day or 0) - F.col("last_day")).alias("recency_days")
    customers = totals.select("customer_id", recency, "orders", "spend")

    log_features = [F.log1p(F.greatest(metric, F.lit(0))) for metric in _RFM_COLUMNS]
    stats = customers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(1))
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    training = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(training)
    return model.transform(training).select(
        *customers.columns, (F.col("prediction") + 1).alias("segment")
    )
