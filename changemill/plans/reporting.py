"""Registry of the reports and models that run on a lake's tables, keyed by name."""

from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from changemill.lake import Lake
from changemill.models import cancellation, demand, recommendations, segments, spending
from changemill.plans.gold import write_mart
from changemill.plans.intake import extract_table_changes
from changemill.reports import (
    customers,
    delivery,
    estimates,
    integrity,
    lifecycle,
    payloads,
    products,
    rules,
    sales,
    streams,
)
from changemill.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SHOP_TABLES
from changemill.spec import TableSpec

_SALES_TABLES = (ORDERS, ORDER_ITEMS, PRODUCTS)
_QUARTER_DAYS = 91
_FORECAST_DAYS = 14


class ReportInputs(NamedTuple):
    """Inputs available to a report. Reporting periods end on ``day``, and forecasts start on it."""

    lake: Lake
    day: date

    def log(self) -> tuple[DataFrame, tuple[TableSpec, ...]]:
        """Return the bronze log and its table specs."""
        return self.lake.bronze.read(), self.lake.tables

    def changes(self, *specs: TableSpec) -> list[DataFrame]:
        """Return the typed change events for each table."""
        bronze = self.lake.bronze.read()
        return [extract_table_changes(bronze, spec) for spec in specs]

    def silver(self, *specs: TableSpec) -> list[DataFrame]:
        """Read the given silver tables from one consistent snapshot."""
        versions = self.lake.silver_group.versions()
        return [self.lake.silver(spec).read(versions[spec.name]) for spec in specs]


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "schema_drift": lambda inputs: payloads.detect_schema_drift(*inputs.log()),
    "field_edits": lambda inputs: payloads.get_field_changes(*inputs.log()),
    "empty_updates": lambda inputs: payloads.count_noop_updates(*inputs.log()),
    "broken_chains": lambda inputs: payloads.find_before_image_mismatches(
        *inputs.log()
    ),
    "missing_offsets": lambda inputs: delivery.missing_offsets(
        inputs.lake.bronze.read()
    ),
    "late_arrivals": lambda inputs: delivery.count_late_arrivals(
        inputs.lake.bronze.read()
    ),
    "completeness_by_age": lambda inputs: delivery.compute_completeness_by_age(
        *inputs.log()
    ),
    "freshness": lambda inputs: delivery.compute_freshness(*inputs.log()),
    "arrival_order_drift": lambda inputs: delivery.arrival_order_drift(*inputs.log()),
    "changed_keys": lambda inputs: estimates.estimate_changed_keys(*inputs.log()),
    "rule_failures": lambda inputs: rules.count_daily_rule_failures(
        inputs.changes(*inputs.lake.tables), inputs.lake.tables
    ),
    "stale_keys": lambda inputs: rules.find_stale_keys(*inputs.log()),
    "orphans": lambda inputs: integrity.find_orphan_references(
        *inputs.silver(*SHOP_TABLES)
    ),
    "unreconciled_orders": lambda inputs: integrity.find_unreconciled_orders(
        *inputs.silver(ORDERS, ORDER_ITEMS)
    ),
    "history_faults": lambda inputs: integrity.history_faults(
        *inputs.silver(CUSTOMERS), CUSTOMERS.keys
    ),
    "stream_health": lambda inputs: streams.stream_health(
        inputs.lake.stream_progress.read()
    ),
    "slow_spells": lambda inputs: streams.slow_spells(
        inputs.lake.stream_progress.read()
    ),
    "batch_costs": lambda inputs: streams.batch_costs(
        inputs.lake.stream_progress.read()
    ),
    "line_facts": lambda inputs: sales.build_order_line_facts(
        *inputs.silver(*SHOP_TABLES)
    ),
    "sales_rollup": lambda inputs: sales.build_sales_rollup(
        *inputs.silver(*_SALES_TABLES)
    ),
    "cohorts": lambda inputs: sales.compute_cohort_metrics(*inputs.silver(ORDERS)),
    "rolling_buyers": lambda inputs: estimates.estimate_rolling_buyers(
        estimates.build_daily_buyer_sketches(*inputs.silver(ORDERS))
    ),
    "value_deciles": lambda inputs: estimates.estimate_value_deciles(
        *inputs.silver(ORDERS, CUSTOMERS)
    ),
    "tier_moves": lambda inputs: customers.count_tier_transitions(
        *inputs.silver(CUSTOMERS), inputs.day - timedelta(365), 12
    ),
    "identity_groups": lambda inputs: customers.resolve_identity_groups(
        *inputs.silver(CUSTOMERS)
    ),
    "milestones": lambda inputs: lifecycle.get_order_milestones(
        *inputs.changes(ORDERS)
    ),
    "transitions": lambda inputs: lifecycle.transitions(*inputs.changes(ORDERS)),
    "outcome_odds": lambda inputs: lifecycle.compute_outcome_probabilities(
        *inputs.changes(ORDERS)
    ),
    "backlog": lambda inputs: lifecycle.compute_daily_backlog(
        *inputs.changes(ORDERS), inputs.day - timedelta(_QUARTER_DAYS), inputs.day
    ),
    "price_history": lambda inputs: products.build_price_history(
        *inputs.changes(PRODUCTS)
    ),
    "prices_at_sale": lambda inputs: products.get_prices_at_sale(
        *inputs.changes(ORDER_ITEMS, PRODUCTS)
    ),
    "bought_together": lambda inputs: products.find_product_pairs(
        *inputs.silver(ORDER_ITEMS)
    ),
    "centrality": lambda inputs: products.compute_product_centrality(
        *inputs.silver(ORDER_ITEMS)
    ),
    "segments": lambda inputs: segments.segment_customers(*inputs.silver(ORDERS)),
    "cancellation_risks": lambda inputs: cancellation.predict_cancellation_risk(
        *inputs.silver(ORDERS), inputs.day
    ),
    "predicted_spending": lambda inputs: spending.predict_spending(
        *inputs.silver(ORDERS), inputs.day, _QUARTER_DAYS
    ),
    "recommendations": lambda inputs: recommendations.recommend_products(
        *inputs.silver(*_SALES_TABLES), inputs.day
    ),
    "demand_forecast": lambda inputs: demand.forecast_demand(
        *inputs.silver(*_SALES_TABLES), inputs.day, _FORECAST_DAYS
    ),
}


def store_report(lake: Lake, name: str, day: date) -> DataFrame:
    """Compute one of the ``REPORTS``, overwrite its gold directory, and return the stored result."""
    return write_mart(lake, name, REPORTS[name](ReportInputs(lake, day)))
