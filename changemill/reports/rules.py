"""Reports on data quality rule failures and their impact on the silver tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import (
    case_by_source_table,
    commit_position,
    sum_or_zero,
)
from changemill.functions.dates import utc_date
from changemill.operators.changes import get_keyed_changes
from changemill.operators.joins import lookup_join, union_by_name
from changemill.operators.quality import get_failed_rules, get_failed_rules_by_table
from changemill.spec import POSITION_COLUMNS, TableSpec, get_common_keys


def count_daily_rule_failures(
    changes: Sequence[DataFrame], specs: Sequence[TableSpec]
) -> DataFrame:
    """Count, per table, day and rule, the changes that were checked, failed the rule, and failed only that rule."""
    rule_results = union_by_name(
        df.filter("NOT op <=> 'd'").select(
            F.lit(spec.name).alias("source_table"),
            "ts_ms",
            get_failed_rules(spec).alias("broken"),
        )
        for df, spec in zip(changes, specs, strict=True)
    )
    table_rules = case_by_source_table(
        {spec.name: F.lit(list(spec.rules)).cast("array<string>") for spec in specs}
    )
    rule, count = F.col("rule_name"), F.col("count")
    return (
        rule_results.groupBy(
            "source_table", utc_date("ts_ms").alias("change_date"), "broken"
        )
        .count()
        .withColumn("rule_name", F.explode(table_rules))
        .groupBy("source_table", "change_date", "rule_name")
        .agg(
            F.sum(count).alias("checked"),
            sum_or_zero(F.when(F.find_in_set(rule, "broken") > 0, count)).alias(
                "failed"
            ),
            sum_or_zero(F.when(F.col("broken") == rule, count)).alias("failed_alone"),
        )
        .withColumn("failed_pct", 100 * F.col("failed") / F.col("checked"))
    )


def find_stale_keys(bronze: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Find keys whose latest change was quarantined, leaving the silver row stale or missing.

    A single aggregation yields each key's latest valid change and its distinct rejected changes. Both sides
    of the join reuse that shuffle, so the log is parsed only once.
    """
    key_columns = ["source_table", *get_common_keys(specs)]
    changes = (
        get_keyed_changes(bronze, [spec.only_checked() for spec in specs])
        .withColumn("dq_failures", get_failed_rules_by_table(specs))
        .groupBy(
            *key_columns,
            F.when(F.col("dq_failures") != "", commit_position()).alias("rejected_at"),
        )
        .agg(F.max(F.struct(*POSITION_COLUMNS, "op", "dq_failures")).alias("change"))
    )
    latest_valid_changes = changes.filter("change.dq_failures = ''").select(
        *key_columns, F.col("change").alias("valid")
    )
    return (
        lookup_join(
            changes.filter("change.dq_failures <> ''"),
            latest_valid_changes,
            key_columns,
        )
        .filter("valid IS NULL OR change > valid")
        .groupBy(*key_columns, "valid")
        .agg(F.max("change").alias("last"), F.count("*").alias("rejected_since"))
        .select(
            *key_columns,
            F.col("last.ts_ms").alias("last_ts_ms"),
            "last.dq_failures",
            F.col("valid.ts_ms").alias("valid_ts_ms"),
            "rejected_since",
            F.when(F.col("valid.op") != "d", "stale")
            .otherwise("missing")
            .alias("effect"),
        )
    )
