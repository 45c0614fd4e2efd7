import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from changemill.plans.chains import Retries
from changemill.plans.gold import SHOP_MARTS_DIR, MissingSilverTable, build_marts
from changemill.queries import gold, gold_sql
from changemill.shop import ORDERS
from tests.builders import (
    DataFolder,
    make_customer,
    frame,
    item,
    ms_to_datetime,
    order,
    product,
)
from tests.comparison import assert_matches_sql, assert_same_rows


def make_edge_case_silver_tables(spark, path, num_customers):
    """Write silver tables with ties, nulls, orphaned foreign keys, duplicate current rows and sparse IDs."""
    rng = random.Random(num_customers)
    data_folder = DataFolder(spark, path)
    ids = [key * 30_000 for key in range(num_customers)]
    scd2_fields = dict(effective_from=ms_to_datetime(0), is_current=True)
    data_folder.add(
        "silver_customers",
        [
            make_customer(key, city=rng.choice(["a", None]), **scd2_fields)
            for key in ids + ids[:2]
        ],
    )
    amounts = [0.0, 0.0, 0.01, 0.05, 1000.0, 1000.01]
    order_fields = [
        dict(customer_id=key, total_amount=rng.choice(amounts))
        for key in [*ids, *ids, -1]
    ]
    orders = [
        order(key, status=rng.choice(["paid", "refunded", "cancelled"]), **fields)
        for key, fields in enumerate(order_fields)
    ]
    data_folder.add("silver_orders", orders)
    names = [None, *map(str, range(25))]
    products = [
        product(key, name=rng.choice(names), category=rng.choice(["a", None]))
        for key in range(40)
    ]
    data_folder.add("silver_products", products)
    item_fields = [
        dict(
            product_id=rng.choice([None, *range(45)]),
            unit_price=rng.choice(amounts[2:]),
        )
        for _ in range(60)
    ]
    data_folder.add(
        "silver_order_items",
        [item(key, **fields) for key, fields in enumerate(item_fields)],
    )
    return data_folder.path


@pytest.mark.parametrize("customers", [0, 6, 137])
def test_deciles_match_ntile_regardless_of_ties_and_row_count(
    spark, tmp_path, customers
):
    data_dir = make_edge_case_silver_tables(spark, tmp_path, customers)
    assert_matches_sql(
        gold.gold_customer_ltv(spark, data_dir), data_dir, gold_sql.GOLD_CUSTOMER_LTV
    )


def test_product_ranks_match_dense_rank_with_ties_and_nulls(spark, tmp_path):
    data_dir = make_edge_case_silver_tables(spark, tmp_path, 1)
    assert_matches_sql(
        gold.gold_top_products(spark, data_dir), data_dir, gold_sql.GOLD_TOP_PRODUCTS
    )


def test_each_sql_file_overwrites_its_own_mart(spark, lake, tmp_path):
    (tmp_path / "b_ids.sql").write_text(
        "-- Not from silver_products.\nSELECT id FROM silver_orders;\n"
    )
    (tmp_path / "a_count.sql").write_text(
        "SELECT count(*) AS orders FROM silver_orders"
    )
    for ids in ([1, 2], [3]):
        marts = build_marts(
            lake, {"orders": frame(spark, ORDERS.fields, map(order, ids))}, tmp_path
        )
    assert list(marts) == ["a_count", "b_ids"]
    assert_same_rows(spark.read.parquet(lake.gold("b_ids")), [(3,)])


def test_failed_build_preserves_published_mart(spark, lake, tmp_path):
    (tmp_path / "ratio.sql").write_text("SELECT 6 div id AS ratio FROM silver_orders")
    build_marts(lake, {"orders": spark.range(2, 3)}, tmp_path)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        build_marts(lake, {"orders": spark.range(3)}, tmp_path)
    assert_same_rows(spark.read.parquet(lake.gold("ratio")), [(3,)])
    assert [path.name for path in Path(lake.marts).iterdir()] == ["ratio"]


def test_customers_with_equal_amounts_and_sparse_ids_are_bucketed_evenly(spark):
    session = spark.newSession()
    customers_df = session.range(20_000).selectExpr(
        "xxhash64(id) AS id", "'' AS name", "'' AS city", "'' AS tier"
    )
    customers_df.selectExpr("*", "true AS is_current").createTempView(
        "silver_customers"
    )
    customers_df.selectExpr(
        "id AS customer_id", "'paid' AS status", "5 AS total_amount"
    ).createTempView("silver_orders")
    staged_df = session.sql(
        (SHOP_MARTS_DIR / "staging" / "gold_customer_ltv.sql").read_text()
    )
    num_buckets, max_bucket_size = (
        staged_df.groupBy("amount", "id_block")
        .count()
        .selectExpr("count(*)", "max(count)")
        .first()
    )
    assert num_buckets == 1000 and max_bucket_size < 40


def test_missing_silver_table_is_reported_before_any_write(spark, lake):
    with pytest.raises(
        MissingSilverTable, match="gold_customer_ltv needs silver_customers"
    ):
        build_marts(lake, {"orders": frame(spark, ORDERS.fields, [order(1)])})
    assert not Path(lake.root).exists()


def test_stage_is_retried_at_most_twice():
    def make_flaky_stage(num_failures):
        divisors = iter([0] * num_failures + [1])
        return lambda: 1 / next(divisors)

    assert Retries().run("stage", make_flaky_stage(2)) == 1
    with pytest.raises(ZeroDivisionError):
        Retries().run("stage", make_flaky_stage(3))
