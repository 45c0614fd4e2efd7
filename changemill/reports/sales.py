"""Sales facts and aggregates built from the silver tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changemill.functions.dates import instant, written_date
from changemill.functions.money import line_amount, to_money, total
from changemill.operators.joins import lookup_join
from changemill.operators.temporal import join_point_in_time


def get_non_cancelled_orders(orders: DataFrame) -> DataFrame:
    """Return ``order_id``, ``customer_id``, ``order_date`` and exact ``amount`` for non-cancelled orders."""
    return orders.filter("status <> 'cancelled'").select(
        F.col("id").alias("order_id"),
        "customer_id",
        written_date("created_at").alias("order_date"),
        to_money("total_amount").alias("amount"),
    )


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Return non-cancelled orders with a non-null order date."""
    return get_non_cancelled_orders(orders).filter("order_date IS NOT NULL")


def get_sales_lines(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Join order lines to their product category and the given non-cancelled orders, dropping unmatched lines."""
    return (
        items.select("order_id", "product_id", "quantity", "unit_price")
        .join(_get_product_categories(products), "product_id")
        .join(orders.drop("amount"), "order_id")
    )


def build_order_line_facts(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Enrich every order line with its order, product category and the customer version as of the order time."""
    order_headers = orders.select(
        F.col("id").alias("order_id"),
        "customer_id",
        "status",
        written_date("created_at").alias("order_date"),
        instant("created_at").alias("ordered_at"),
    )
    customer_dimension = customers.withColumnRenamed("id", "customer_id")
    enriched_orders = join_point_in_time(
        order_headers,
        customer_dimension,
        ["customer_id"],
        "ordered_at",
        ["tier", "city"],
    )
    return lookup_join(
        lookup_join(items, _get_product_categories(products), ["product_id"]),
        enriched_orders,
        ["order_id"],
    ).select(
        F.col("id").alias("item_id"),
        "order_id",
        "product_id",
        "quantity",
        line_amount().cast("double").alias("line_amount"),
        "customer_id",
        "status",
        "order_date",
        "category",
        "version.tier",
        "version.city",
        F.col("version.effective_from").alias("version_from"),
    )


def build_sales_rollup(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up sales by month, category and product, with all subtotals and exact order and buyer counts.

    Each order has one buyer, so both counts come from grouping by order and then by buyer. Using two distinct
    aggregates instead would triple the rows at every level.
    """
    rollup_columns = ["order_month", "category", "product_id"]
    grouping_sets = [
        ["customer_id", *rollup_columns[:depth]]
        for depth in range(len(rollup_columns) + 1)
    ]
    depth = len(rollup_columns) - F.bit_count(F.grouping_id())
    return (
        get_sales_lines(get_non_cancelled_orders(orders), items, products)
        .withColumns(
            {"order_month": F.trunc("order_date", "month"), "amount": line_amount()}
        )
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            depth.alias("depth"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("amount"),
            F.count_distinct("order_id").alias("orders"),
        )
        .groupBy("depth", *rollup_columns)
        .agg(
            F.sum("units").alias("units"),
            total("amount").alias("revenue"),
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("buyers"),
        )
    )


def compute_cohort_metrics(orders: DataFrame) -> DataFrame:
    """Compute retention and cumulative value per customer, with cohorts defined by first order month.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_index")
    cohort_size = F.first("active_customers").over(cumulative_window)
    return (
        get_dated_orders(orders)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("month_index"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("amount").alias("amount"))
        .select(
            "cohort_month",
            "month_index",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            F.col("amount").cast("double").alias("revenue"),
            (
                F.sum("amount").over(cumulative_window).cast("double") / cohort_size
            ).alias("value_per_customer"),
        )
    )


def _get_product_categories(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), "category")
