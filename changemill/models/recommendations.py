"""Product recommendations based on clusters of products that customers buy around the same time.

Each customer's products are ordered by first purchase date. Products within a few positions of each other *co-occur*,
like words in a skip-gram window, so the cost is linear rather than quadratic in the number of purchases. Each product
is linked to its most similar co-occurring product, and each connected component of the resulting graph is a
*cluster* (Sarfraz et al., CVPR 2019).

A product's score for a customer is its expected purchase count if the customer's purchases in each cluster were
redistributed by popularity within that cluster, plus a prior of a few purchases distributed by global popularity.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changemill.functions.columns import count_at_most, long_array
from changemill.operators.graph import find_component_roots
from changemill.operators.joins import lookup_join
from changemill.operators.ordered import (
    SKEW_THRESHOLD_ROWS,
    Ordering,
    slice_skewed_keys,
    running_sum,
    with_running_aggregates,
)
from changemill.reports.sales import get_dated_orders, get_sales_lines
from changemill.sources.scratch import materialize

# The co-occurrence window size, and the number of pseudo-purchases distributed by global popularity. Both were tuned
# on a holdout of the last weeks before the cutoff, training on earlier data.
REACH = 6
PRIOR_PURCHASES = 10

_ID_QUANTILES = [step / 1024 for step in range(1, 1024)]


def recommend_products(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_k: int = 10,
    task_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Using purchases before the cutoff, return each buyer's ``top_k`` products among those bought only by others.

    Customers with about ``task_rows`` products or more are split across tasks to limit skew; results are unaffected.
    """
    key_cols = ["customer_id", "product_id"]
    sales_lines = get_sales_lines(
        get_dated_orders(orders).filter(F.col("order_date") < cutoff), items, products
    )
    purchases = materialize(
        sales_lines.groupBy(*key_cols).agg(F.min("order_date").alias("first_day")),
        "purchases",
    )
    popularity = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    components = find_component_roots(
        _find_most_similar_products(purchases, popularity, task_rows),
        "product_id",
        "other",
    )

    # Each product gets two ``shelf`` values: its cluster id, and null for the global group of all products.
    product_groups = lookup_join(
        popularity, components.withColumnRenamed("node", "product_id"), ["product_id"]
    )
    group_id = F.explode(F.array(F.coalesce("root", "product_id"), F.lit(None))).alias(
        "shelf"
    )
    product_groups = materialize(
        product_groups.select("product_id", "buyers", group_id), "shelves"
    )

    candidates = lookup_join(
        _select_candidate_ranks(purchases, product_groups, top_k, task_rows),
        _rank_by_popularity(product_groups),
        ["shelf", "rank"],
        "inner",
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.groupBy(*key_cols)
        .agg(F.max(F.col("per_buyer") * F.col("buyers")).alias("score"))
        .join(purchases, key_cols, "left_anti")
        .select(
            "customer_id",
            F.row_number().over(score_window).alias("place"),
            "product_id",
            "score",
        )
        .filter(F.col("place") <= top_k)
    )


def _find_most_similar_products(
    purchases: DataFrame, popularity: DataFrame, task_rows: int
) -> DataFrame:
    """Return each product's closest co-occurring product as ``other``. Cosine similarity limits popularity bias."""
    slices = slice_skewed_keys(
        purchases, ["customer_id"], "unix_date(first_day)", task_rows
    )
    purchase_ordering = Ordering(["customer_id"], ["first_day", "product_id"], slices)
    indexed = with_running_aggregates(
        purchases, purchase_ordering, place=running_sum(F.lit(1))
    )
    next_positions = F.explode(
        F.sequence(F.col("place") + 1, F.col("place") + REACH)
    ).alias("place")
    cooccurrences = (
        indexed.join(
            indexed.select(
                "customer_id", F.col("product_id").alias("other"), next_positions
            ),
            ["customer_id", "place"],
        )
        .selectExpr(
            "stack(2, product_id, other, other, product_id) AS (product_id, other)"
        )
        .groupBy("product_id", "other")
        .count()
    )
    return (
        lookup_join(
            cooccurrences,
            popularity.withColumnRenamed("product_id", "other"),
            ["other"],
            "inner",
        )
        .groupBy("product_id")
        .agg(
            F.min(F.struct(-F.pow("count", 2) / F.col("buyers"), "other"))[
                "other"
            ].alias("other")
        )
    )


def _rank_by_popularity(product_groups: DataFrame) -> DataFrame:
    """Add each product's zero-based ``rank`` within each of its groups, by descending buyer count."""
    id_bucket = count_at_most(
        long_array(product_groups.approxQuantile("product_id", _ID_QUANTILES, 1e-4)),
        "product_id",
    )
    buyers_desc = -F.col("buyers")
    popularity_ordering = Ordering(
        ["shelf"], [buyers_desc, "product_id"], F.struct(buyers_desc, id_bucket)
    )
    return with_running_aggregates(
        product_groups, popularity_ordering, rank=running_sum(F.lit(1))
    )


def _select_candidate_ranks(
    purchases: DataFrame, product_groups: DataFrame, top_k: int, task_rows: int
) -> DataFrame:
    """Return the ``per_buyer`` score and enough ranks for ``top_k`` new products, per customer and purchased group."""
    customer_counts = (
        lookup_join(purchases, product_groups, ["product_id"], "inner")
        .groupBy("customer_id", "shelf")
        .count()
    )
    group_totals = product_groups.groupBy("shelf").agg(F.sum("buyers").alias("sold"))
    customer_share = F.when(
        F.isnotnull("shelf"), F.col("count") / F.col("sold")
    ).otherwise(0)
    score_per_buyer = customer_share + PRIOR_PURCHASES / max(purchases.count(), 1)

    start = F.col("start")
    max_rank = F.col("count") + top_k - 1
    return (
        lookup_join(customer_counts, group_totals, ["shelf"], "inner")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), max_rank, F.lit(task_rows)))
        )
        .repartition("customer_id", "shelf", "start")
        .withColumn(
            "rank",
            F.explode(F.sequence(start, F.least(start + task_rows - 1, max_rank))),
        )
        .select("customer_id", "shelf", "rank", score_per_buyer.alias("per_buyer"))
    )
