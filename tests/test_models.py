"""Evaluate models on holdout data from after the cutoff, which must not leak into training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from changemill.models.cancellation import predict_cancellation_risk
from changemill.models.demand import forecast_demand
from changemill.models.recommendations import PRIOR_PURCHASES, REACH, recommend_products
from changemill.models.segments import segment_customers
from changemill.models.spending import predict_spending
from changemill.queries import predictions, predictions_sql
from changemill.queries.predictions import SECOND_QUARTER_START
from changemill.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from changemill.sources.datasets import read_table, read_tables
from tests.builders import frame, item, order, product
from tests.comparison import assert_matches_sql, assert_same_rows, run_duckdb_query


def shop(spark, *tables):
    return [
        frame(spark, spec.fields, rows)
        for spec, rows in zip((ORDERS, ORDER_ITEMS, PRODUCTS), tables, strict=True)
    ]


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, large_data):
    result = predictions.cancellation_risk(spark, large_data).toArrow()
    assert_matches_sql(
        result.drop_columns("risk"), large_data, predictions_sql.CANCELLATIONS
    )
    orders = result.to_pandas()
    num_positive = orders.cancelled.sum()
    num_negative = (~orders.cancelled).sum()
    roc_auc = (
        orders.risk.rank()[orders.cancelled].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert orders.risk.between(0, 1).all()
    assert roc_auc >= 0.69
    assert abs(orders.risk.mean() - orders.cancelled.mean()) <= 0.03


def test_predicted_spending_correlates_with_actual_spending(spark, large_data):
    result = predictions.future_customer_value(spark, large_data).toArrow()
    assert_matches_sql(
        result.drop_columns("predicted_value"),
        large_data,
        predictions_sql.PAST_AND_ACTUAL_VALUES,
    )
    customers = result.to_pandas()
    assert (customers.predicted_value >= 0).all()
    assert customers.predicted_value.rank().corr(customers.actual_value.rank()) >= 0.45
    assert 0.5 <= customers.predicted_value.sum() / customers.actual_value.sum() <= 2


def test_segments_form_compact_clusters(spark, large_data):
    result = predictions.customer_segments(spark, large_data).toArrow()
    assert_matches_sql(
        result.drop_columns("segment"),
        large_data,
        predictions_sql.RECENCY_FREQUENCY_SPEND,
    )
    customers = result.to_pandas()
    log_rfm = np.log1p(customers[["recency_days", "orders", "spend"]].clip(lower=0))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (squared_distances.argmin(axis=1) + 1 == customers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), customers.segment - 1].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )


def test_forecast_outperforms_recent_mean_baseline(spark, large_data):
    result = predictions.category_demand_forecast(spark, large_data).toArrow()
    assert_matches_sql(
        result.drop_columns("forecast_units"),
        large_data,
        predictions_sql.ACTUAL_AND_BASELINE_UNITS,
    )
    demand = result.to_pandas()
    assert (demand.forecast_units >= 0).all()
    assert (demand.forecast_units - demand.actual_units).abs().sum() < (
        demand.baseline_units - demand.actual_units
    ).abs().sum()


def test_recommendations_match_exact_top_scores_and_outperform_bestsellers(
    spark, large_data
):
    purchases = run_duckdb_query(large_data, predictions_sql.PURCHASES).to_pandas()
    train_purchases = (
        purchases[purchases.is_past]
        .sort_values(["first_day", "product_id"])
        .assign(bought=1.0)
    )
    interactions = train_purchases.pivot(
        index="customer_id", columns="product_id", values="bought"
    ).fillna(0)
    holdout_purchases = set(
        purchases[~purchases.is_past][["customer_id", "product_id"]].itertuples(
            index=False
        )
    )
    buyer_counts = interactions.sum().to_numpy()

    cooccurrence = np.zeros((len(buyer_counts), len(buyer_counts)), dtype=np.int64)
    for _, products in train_purchases.groupby("customer_id").product_id:
        sequence = interactions.columns.get_indexer(products)
        for offset in range(1, REACH + 1):
            cooccurrence[sequence[:-offset], sequence[offset:]] += 1
    cooccurrence += cooccurrence.T.copy()
    cluster_ids = np.arange(len(buyer_counts))
    for product_idx, neighbor_idx in enumerate(
        (cooccurrence**2 / buyer_counts).argmax(axis=1)
    ):
        if cooccurrence[product_idx].any():
            cluster_ids[cluster_ids == cluster_ids[product_idx]] = cluster_ids[
                neighbor_idx
            ]
    same_cluster = (cluster_ids[:, None] == cluster_ids).astype(float)
    scores = (
        interactions.to_numpy() @ same_cluster / (buyer_counts @ same_cluster)
        + PRIOR_PURCHASES / buyer_counts.sum()
    ) * buyer_counts
    top_scores = -np.sort(-np.where(interactions, -1, scores))[:, :10]
    result = (
        predictions.product_recommendations(spark, large_data)
        .orderBy("customer_id", "place")
        .collect()
    )
    assert [row.score for row in result] == pytest.approx(top_scores.ravel().tolist())

    bestsellers = interactions.columns.to_numpy()[
        np.argsort(-np.where(interactions, -1, buyer_counts), kind="stable")[:, :10]
    ]
    baseline_hits = sum(
        (customer_id, x) in holdout_purchases
        for customer_id, product_ids in zip(
            interactions.index, bestsellers, strict=True
        )
        for x in product_ids
    )
    assert (
        sum((row.customer_id, row.product_id) in holdout_purchases for row in result)
        >= 1.2 * baseline_hits
    )


def test_account_that_bought_most_products_is_recommended_only_unpurchased_ones(spark):
    product_ids = range(8195)
    orders = [order(key, customer_id=key, created_at="2025-03-01") for key in (1, 2)]
    order_items = [
        item(key, order_id=1 if key >= 3 else 2, product_id=key) for key in product_ids
    ]
    recommendations_df = recommend_products(
        *shop(spark, orders, order_items, map(product, product_ids)),
        SECOND_QUARTER_START,
        task_rows=4096
    )
    expected = [(1, rank, rank - 1) for rank in range(1, 4)] + [
        (2, rank, rank + 2) for rank in range(1, 11)
    ]
    assert_same_rows(recommendations_df.drop("score"), expected)


def test_recommendations_are_independent_of_partitioning(spark, small_data):
    tables = read_tables(
        spark, small_data, "silver_orders", "silver_order_items", "silver_products"
    )
    assert_same_rows(
        recommend_products(*tables, SECOND_QUARTER_START, task_rows=5),
        recommend_products(*tables, SECOND_QUARTER_START),
    )


def test_forecast_uses_full_history_before_cutoff(spark):
    orders = [
        order(key, created_at=day)
        for key, day in enumerate(["2024-06-01", "2025-03-31"])
    ]
    order_items = [item(0, order_id=0, product_id=0), item(1)]
    products = [product(0, category="long ago"), product(1)]
    tables = shop(spark, orders, order_items, products)
    forecast = dict(
        forecast_demand(*tables, SECOND_QUARTER_START, 1)
        .select("category", "forecast_units")
        .collect()
    )
    assert 0 < forecast["long ago"] < forecast["home"]


def test_data_after_cutoff_does_not_leak_into_predictions(spark, small_data):
    orders_df = read_table(spark, small_data, "silver_orders")
    is_after_cutoff = F.col("created_at").between("2025-04", "2026")
    modified_df = orders_df.withColumn(
        "status", F.when(is_after_cutoff, "cancelled").otherwise(F.col("status"))
    )
    for predict in (
        lambda df: predict_cancellation_risk(df, SECOND_QUARTER_START).drop(
            "cancelled"
        ),
        lambda df: predict_spending(df, SECOND_QUARTER_START, 91).drop("actual_value"),
    ):
        assert_same_rows(predict(modified_df), predict(orders_df), tolerance=1e-6)


@pytest.mark.parametrize("count", [0, 1])
def test_models_handle_empty_or_minimal_training_data(spark, count):
    undated_orders = [order(2, created_at="soon"), order(3, created_at=None)]
    orders_df = frame(
        spark,
        ORDERS.fields,
        [order(1, created_at="2025-03-31", total_amount=0.0)] * count + undated_orders,
    )
    tables = (
        orders_df,
        frame(spark, ORDER_ITEMS.fields, [item(1)]),
        frame(spark, PRODUCTS.fields, [product(1)]),
    )
    assert predict_cancellation_risk(orders_df, SECOND_QUARTER_START).isEmpty()
    assert recommend_products(*tables, SECOND_QUARTER_START).isEmpty()
    assert_same_rows(
        predict_spending(orders_df, SECOND_QUARTER_START, 91),
        [(1, 0.0, 0.0, 0.0)] * count,
    )
    assert_same_rows(segment_customers(orders_df), [(1, 0, 1, 0.0, 1)] * count)
    assert_same_rows(
        forecast_demand(*tables, SECOND_QUARTER_START, 1),
        [("home", SECOND_QUARTER_START, 0, 1 / 28, 1.0)] * count,
    )
