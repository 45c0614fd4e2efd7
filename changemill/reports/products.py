"""Product reports: price history and market basket analysis."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import is_delete
from changemill.functions.money import to_money
from changemill.operators.baskets import (
    basket_pagerank,
    find_frequent_pairs,
    build_memberships,
    count_cooccurring_items,
)
from changemill.operators.history import (
    VERSION_FIELDS,
    spans_to_dimension,
    build_version_spans,
)
from changemill.operators.joins import lookup_join, union_by_name
from changemill.operators.ordered import (
    build_commit_ordering,
    running_max,
    running_sum,
    with_running_aggregates,
)
from changemill.operators.quality import filter_applicable_changes
from changemill.operators.state import get_earliest_per_key
from changemill.operators.temporal import join_latest_change_as_of
from changemill.shop import ORDER_ITEMS, PRODUCTS
from changemill.spec import POSITION_COLUMNS

PRICE_HISTORY_SPEC = replace(PRODUCTS, tracked=("price", "category"))


def build_price_history(product_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product price and category, with version numbers and the previous price."""
    ordering = build_commit_ordering(product_changes, PRODUCTS.keys)
    spans = build_version_spans(
        filter_applicable_changes(product_changes, PRODUCTS),
        PRICE_HISTORY_SPEC,
        ordering,
    )
    previous_price = running_max(F.struct(*POSITION_COLUMNS, "price"))
    numbered_spans = with_running_aggregates(
        spans, ordering, earlier=running_sum(F.lit(1)), previous=previous_price
    )
    return spans_to_dimension(numbered_spans, PRODUCTS, "earlier", "previous").select(
        "id",
        (F.col("earlier") + 1).alias("version_no"),
        "name",
        "category",
        "price",
        F.col("previous.price").alias("previous_price"),
        *VERSION_FIELDS,
    )


def get_prices_at_sale(
    item_changes: DataFrame, product_changes: DataFrame
) -> DataFrame:
    """Return each inserted order line with the list price as of its commit position, and the discount."""
    inserts = filter_applicable_changes(item_changes, ORDER_ITEMS).filter("op = 'c'")
    order_lines = get_earliest_per_key(
        inserts.select("id", *POSITION_COLUMNS, "product_id", "quantity", "unit_price"),
        ["id"],
    )
    prices = filter_applicable_changes(product_changes, PRODUCTS).select(
        F.col("id").alias("product_id"),
        *POSITION_COLUMNS,
        F.when(~is_delete(), F.col("price")).alias("price"),
    )
    ordering = build_commit_ordering(union_by_name([inserts, prices]), ["product_id"])
    list_price = F.col("listed.price")
    return join_latest_change_as_of(
        order_lines, prices, ordering, "listed", ["price"]
    ).select(
        F.col("id").alias("item_id"),
        "product_id",
        "ts_ms",
        "quantity",
        "unit_price",
        list_price.alias("list_price"),
        F.when(list_price.isNotNull(), F.col("listed.ts_ms")).alias("priced_ts_ms"),
        (F.col("quantity") * (to_money(list_price) - to_money("unit_price")))
        .cast("double")
        .alias("discount"),
    )


def find_product_pairs(items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with confidence and lift."""
    memberships = _build_baskets(items)
    support = memberships.groupBy("item").count()
    pairs = find_frequent_pairs(memberships).toDF("product_a", "product_b", "together")
    for side in "ab":
        pairs = lookup_join(
            pairs,
            support.toDF(f"product_{side}", f"baskets_{side}"),
            [f"product_{side}"],
            "inner",
        )
    total_baskets = memberships.agg(F.count_distinct("basket")).scalar()
    pair_support = F.col("together").cast("double")
    support_a = F.col("baskets_a").cast("double")
    return pairs.withColumns(
        {
            "confidence": pair_support / support_a,
            "lift": pair_support * total_baskets / (support_a * F.col("baskets_b")),
        }
    )


def compute_product_centrality(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    memberships = _build_baskets(items)
    centrality = count_cooccurring_items(memberships).join(
        basket_pagerank(memberships, iterations, damping), "item"
    )
    return centrality.withColumnRenamed("item", "product_id")


def _build_baskets(items: DataFrame) -> DataFrame:
    return build_memberships(
        items.selectExpr("order_id AS basket", "product_id AS item")
    )
