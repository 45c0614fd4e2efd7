"""Point-in-time enrichment of new orders with the customer's tier and city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changemill.functions.columns import commit_position
from changemill.lake import Lake
from changemill.operators.joins import lookup_join, union_by_name
from changemill.operators.ordered import build_commit_ordering
from changemill.operators.quality import filter_applicable_changes
from changemill.operators.state import get_earliest_per_key, get_latest_per_key
from changemill.operators.temporal import join_latest_change_as_of
from changemill.session import held
from changemill.settings import StreamSettings
from changemill.shop import CUSTOMERS, ORDERS
from changemill.sources.scratch import temporarily
from changemill.spec import CHANGE_HEADER, to_ddl
from changemill.streaming.runtime import UpsertTable, get_change_journal, start_stream

_ORDER_FIELDS = {
    "ts_ms": "bigint",
    "lsn": "bigint",
    "customer_id": "bigint",
    "total_amount": "double",
}
_PROFILE_FIELDS = {"tier": "string", "city": "string"}
_PROFILE_CHANGE_FIELDS = {"customer_id": "bigint", **CHANGE_HEADER, **_PROFILE_FIELDS}


def get_enriched_orders_table(lake: Lake) -> UpsertTable:
    """Return the table of orders as first created, with customer tier, city and lookup source (``found_in``)."""
    return UpsertTable(
        lake,
        "stamped_orders",
        {"id": "bigint"},
        {**_ORDER_FIELDS, **_PROFILE_FIELDS, "found_in": "string"},
    )


def get_current_profiles(dimension: DataFrame) -> DataFrame:
    """Return each customer's latest current profile in the ``stored`` struct column."""
    by_customer = dimension.filter("is_current").groupBy(
        F.col("id").alias("customer_id")
    )
    return by_customer.agg(
        F.max(F.struct("effective_from", *_PROFILE_FIELDS))
        .dropFields("effective_from")
        .alias("stored")
    )


def enrich_orders(
    orders: DataFrame, profile_changes: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Enrich each order from the customer's latest preceding change, falling back to ``get_current_profiles``."""
    ordering = build_commit_ordering(
        union_by_name([orders, profile_changes]), ["customer_id"]
    )
    no_prior_change = F.isnull("changed")
    was_deleted = F.col("changed.op") == "d"
    profile_source = (
        F.when(was_deleted, "deleted")
        .when(~no_prior_change, "changes")
        .when(F.isnotnull("stored"), "silver")
        .otherwise("unknown")
    )
    profile_cols = [
        F.when(no_prior_change, F.col("stored")[name])
        .when(~was_deleted, F.col("changed")[name])
        .alias(name)
        for name in _PROFILE_FIELDS
    ]
    joined = join_latest_change_as_of(
        orders, profile_changes, ordering, "changed", ["op", *_PROFILE_FIELDS]
    )
    return lookup_join(joined, profiles, ["customer_id"]).select(
        *orders.columns, *profile_cols, profile_source.alias("found_in")
    )


def start_order_enrichment(
    lake: Lake,
    order_changes: DataFrame,
    customer_changes: DataFrame,
    dimension: DataFrame,
    settings: StreamSettings,
) -> StreamingQuery:
    """Maintain the enriched orders table. ``dimension`` is the customer snapshot from before the streams began.

    Each batch enriches its new orders and re-enriches existing orders that follow one of its customer changes.
    The dimension is aggregated once, and each batch looks up only its own customers there and in the journal.
    """
    enriched_table = get_enriched_orders_table(lake)
    journal = get_change_journal(
        lake,
        "profile_changes",
        "customer_id",
        {"customer_id": "bigint", **_PROFILE_FIELDS},
    )
    profiles_table = UpsertTable(
        lake,
        "stored_profiles",
        {"customer_id": "bigint"},
        {"stored": f"struct<{to_ddl(_PROFILE_FIELDS)}>"},
    )
    if not profiles_table.exists():
        profiles_table.load(get_current_profiles(dimension))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with held(batch_df) as cached_df:
            # In the unioned stream, only order rows have an id.
            new_orders = cached_df.filter("id IS NOT NULL").select("id", *_ORDER_FIELDS)
            with temporarily(
                _find_orders_to_enrich(
                    enriched_table,
                    new_orders,
                    journal.merge(cached_df.filter("id IS NULL")),
                ),
                "due",
            ) as to_enrich:
                with temporarily(
                    _prune_profile_changes(
                        journal.last_changes_for(to_enrich), to_enrich
                    ),
                    "history",
                ) as history:
                    enriched_table.put(
                        enrich_orders(
                            to_enrich, history, profiles_table.read_for(to_enrich)
                        )
                    )

    combined_changes = union_by_name(
        [
            filter_applicable_changes(order_changes, ORDERS)
            .filter("op = 'c'")
            .select("id", *_ORDER_FIELDS),
            filter_applicable_changes(customer_changes, CUSTOMERS)
            .withColumnRenamed("id", "customer_id")
            .select(*_PROFILE_CHANGE_FIELDS),
        ]
    )
    return start_stream(
        combined_changes.writeStream.foreachBatch(process_batch),
        lake,
        "order_enrichment",
        settings,
    )


def _find_orders_to_enrich(
    enriched_table: UpsertTable, new_orders: DataFrame, profile_changes: DataFrame
) -> DataFrame:
    """Return the new orders and the existing orders affected by the profile changes.

    IDs increase over time and rows are clustered by ID, so the ``ts_ms`` filter skips all but the newest stored orders.
    """
    first_changes = profile_changes.groupBy("customer_id").agg(
        F.min(commit_position()).alias("since")
    )
    recent_orders = enriched_table.kept_changes().filter(
        F.col("ts_ms") >= F.lit(profile_changes.agg(F.min("ts_ms")).first()[0])
    )
    stale_orders = lookup_join(
        recent_orders, first_changes, ["customer_id"], "inner"
    ).filter(commit_position() >= F.col("since"))
    existing_orders = enriched_table.read_for(
        new_orders.select("id").union(stale_orders.select("id"))
    )
    return get_earliest_per_key(
        new_orders.union(existing_orders.select(*new_orders.columns)), ["id"]
    )


def _prune_profile_changes(profile_changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep each customer's latest change that predates all the orders, plus every later change."""
    is_recent = F.col("ts_ms") >= orders.agg(F.min("ts_ms")).scalar()
    return get_latest_per_key(
        profile_changes.withColumn("at", F.when(is_recent, commit_position())),
        ["customer_id", "at"],
    ).drop("at")
