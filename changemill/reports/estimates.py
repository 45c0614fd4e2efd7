"""Approximate aggregations using bounded-size sketches to minimize shuffled data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.dates import utc_date
from changemill.functions.money import total
from changemill.operators.changes import get_change_keys
from changemill.operators.envelope import with_envelope
from changemill.reports.sales import get_dated_orders, get_non_cancelled_orders
from changemill.sources.scratch import materialize
from changemill.spec import TableSpec, get_common_keys

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# With this many counters, a frequent key's count is off by less than 0.1% of the rows.
_MAX_TRACKED_KEYS = 4_096


def estimate_changed_keys(bronze: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Count changes and estimate distinct keys per table and day. Rows with a null date cover the whole log."""
    sketch = F.hll_sketch_agg(F.xxhash64(*get_common_keys(specs)), _HLL_LG_CONFIG_K)
    rollup_dates = F.array_distinct(F.array("day", F.lit(None)))
    return (
        get_change_keys(bronze, specs)
        .groupBy("source_table", utc_date("ts_ms").alias("day"))
        .agg(F.count("*").alias("events"), sketch.alias("ids"))
        .withColumn("change_date", F.explode(rollup_dates))
        .groupBy("source_table", "change_date")
        .agg(
            F.sum("events").alias("events"),
            _estimate_distinct_count(F.col("ids")).alias("changed_ids"),
        )
    )


def build_daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return each day's order count and an HLL sketch of its buyers (at most 16 KB)."""
    sketch = F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K)
    return (
        get_dated_orders(orders)
        .groupBy("order_date")
        .agg(F.count("*").alias("orders"), sketch.alias("buyers"))
    )


def estimate_rolling_buyers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over rolling windows ending on each day, using only the daily sketches."""
    age_days = F.col("age")
    buyer_counts = [
        _estimate_distinct_count(F.when(age_days < days, F.col("buyers"))).alias(
            f"buyers_{days}d"
        )
        for days in window_days
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("order_date", age_days).alias("order_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("orders"))).alias("orders"), *buyer_counts
        )
        .filter("orders IS NOT NULL")
    )


def estimate_delivery_lag(
    records: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of commit-to-arrival lag per topic and arrival date."""
    arrival_ms = F.unix_millis("kafka_ts")
    lag_ms = arrival_ms - F.col("_envelope.source.ts_ms")
    lag_percentiles = F.percentile_approx(
        lag_ms, [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        with_envelope(records, "source struct<ts_ms bigint>")
        .filter(lag_ms.isNotNull())
        .groupBy("topic", utc_date(arrival_ms).alias("arrival_date"))
        .agg(
            F.count("*").alias("records"),
            F.max(lag_ms).alias("max_lag_ms"),
            *(
                lag_percentiles[index].alias(f"p{percentile}_lag_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every key with at least ``min_share`` of its topic's records, and none with less than half that share."""
    top_k = int(2 / min_share)
    max_items_tracked = max(_MAX_TRACKED_KEYS, 20 * top_k)
    top_keys = F.call_function(
        "approx_top_k",
        F.col("msg_key").cast("string"),
        F.lit(top_k),
        F.lit(max_items_tracked),
    )
    return (
        records.filter("msg_key IS NOT NULL")
        .groupBy("topic")
        .agg(F.count("*").alias("topic_records"), top_keys.alias("frequent"))
        .select(
            "topic",
            "topic_records",
            F.inline("frequent").alias("msg_key", "estimated_records"),
        )
        .filter(F.col("estimated_records") >= 0.75 * min_share * F.col("topic_records"))
        .select("topic", "msg_key", "topic_records", "estimated_records")
    )


def estimate_value_deciles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each current customer's exact lifetime value and assign a decile from nine approximate cut points."""
    current_customers = (
        customers.filter("is_current")
        .select(F.col("id").alias("customer_id"))
        .distinct()
    )
    customer_spend = (
        get_non_cancelled_orders(orders)
        .groupBy("customer_id")
        .agg(total("amount").alias("lifetime_value"))
    )
    lifetime_values = materialize(
        customer_spend.join(current_customers, "customer_id"), "values"
    )
    quantiles = [decile / 10 for decile in range(1, 10)]
    cut_points = lifetime_values.agg(
        F.percentile_approx("lifetime_value", quantiles, _PERCENTILE_ACCURACY)
    ).scalar()
    num_cuts_above = F.size(
        F.filter("cuts", lambda cut_point: F.col("lifetime_value") < cut_point)
    )
    return lifetime_values.withColumn("cuts", cut_points).select(
        *lifetime_values.columns, (num_cuts_above + 1).alias("value_decile")
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
