"""Reports on the customer dimension's history: tier transitions and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.functions.dates import midnight_ms
from changemill.functions.text import tidy
from changemill.operators.graph import find_component_roots
from changemill.operators.joins import lookup_join
from changemill.operators.temporal import validity_interval_columns


def count_tier_transitions(
    customers: DataFrame, first_month: date, num_months: int
) -> DataFrame:
    """Count customers by their tier at the start of each month and one month later.

    '(absent)' means no version was in effect; '(none)' means the version has a null tier. A single aggregation
    per customer finds the tiers at all month starts.
    """
    month_starts = [
        _add_months(first_month, offset) for offset in range(num_months + 1)
    ]
    tier_label = F.coalesce("tier", F.lit("(none)")).alias("label")
    version = F.struct("effective_from", "tier", tier_label)
    valid_from = F.col("_from")
    valid_to = F.col("_to")
    month_starts_us = [midnight_ms(day) * 1000 for day in month_starts]
    effective_versions = [
        F.max(F.when((valid_from <= ts_us) & (ts_us < valid_to), version))
        for ts_us in month_starts_us
    ]

    month_index = F.col("step")
    absent_label = F.lit("(absent)")
    return (
        customers.select("id", "effective_from", "tier", *validity_interval_columns())
        .groupBy("id")
        .agg(F.array(*effective_versions)["label"].alias("tiers"))
        .select(
            "tiers", F.posexplode(F.lit(month_starts[:-1])).alias("step", "month_start")
        )
        .select(
            "month_start",
            F.get("tiers", month_index).alias("before"),
            F.get("tiers", month_index + 1).alias("after"),
        )
        .filter("before IS NOT NULL OR after IS NOT NULL")
        .groupBy(
            "month_start",
            F.coalesce("before", absent_label).alias("from_tier"),
            F.coalesce("after", absent_label).alias("to_tier"),
        )
        .agg(F.count("*").alias("customers"))
    )


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts connected by shared email addresses, and return each with its group's minimum id and size.

    Accounts are linked to the minimum id that used an address rather than pairwise, so a widely shared
    placeholder address adds only one edge per account.
    """
    account_emails = customers.select("id", tidy("email").alias("email")).filter(
        "email <> ''"
    )
    email_id_ranges = account_emails.groupBy("email").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    edges = lookup_join(
        account_emails, email_id_ranges.filter("first_id < last_id"), ["email"], "inner"
    )
    roots = find_component_roots(edges, "id", "first_id").toDF("id", "root")
    non_root_counts = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    accounts = lookup_join(customers.select("id").distinct(), roots, ["id"]).withColumn(
        "group_id", F.coalesce("root", "id")
    )
    group_size = F.zeroifnull("others") + 1
    return lookup_join(accounts, non_root_counts, ["group_id"]).select(
        "id", "group_id", group_size.alias("group_size")
    )


def _add_months(day: date, months: int) -> date:
    years, month_index = divmod(day.month - 1 + months, 12)
    return date(day.year + years, month_index + 1, 1)
