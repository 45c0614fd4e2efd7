"""Reports on bronze row images: schema drift, field-level changes and missing change events."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import (
    all_not_null,
    first_match,
    case_by_source_table,
    sum_or_zero,
)
from changemill.functions.dates import utc_date
from changemill.functions.money import to_money
from changemill.operators.changes import get_change_keys, is_valid_change
from changemill.operators.images import RowImageComparison
from changemill.operators.ordered import (
    SKEW_THRESHOLD_ROWS,
    build_commit_ordering,
    with_lag,
)
from changemill.operators.payload import with_parsed_json
from changemill.operators.state import get_earliest_per_key
from changemill.sources.scratch import materialize
from changemill.spec import POSITION_COLUMNS, TableSpec, get_common_keys

# The source updates these fields on every write, so they don't indicate a meaningful change.
METADATA_FIELDS = ("updated_at",)

# Keys must be parsed from JSON, so skew detection samples only one row in this many.
_SAMPLE_STRIDE = 1_000


def detect_schema_drift(bronze: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Profile each table's after-image fields, declared or not: frequency, JSON types, and first and last seen."""
    field_keys = ["source_table", "field_name"]
    json_type = F.col("kind")
    present_count = F.col("present")
    type_conditions = {
        "null_values": json_type == "VOID",
        "number_values": json_type.isin("BIGINT", "DOUBLE")
        | json_type.startswith("DECIMAL"),
        "string_values": json_type == "STRING",
        "other_values": json_type.isin("BOOLEAN", "ARRAY", "OBJECT"),
    }
    is_declared = case_by_source_table(
        {spec.name: F.col("field_name").isin(*spec.fields) for spec in specs}
    )
    # Append a null sentinel entry to every row so the same pass also counts each table's rows.
    entries = F.array_append(_deduplicate_entries(F.col("fields")), F.lit(None))
    field_stats = (
        with_parsed_json(
            bronze.filter(is_valid_change(specs)),
            "fields",
            "after_json",
            "map<string, variant>",
        )
        .select("source_table", "ts_ms", F.inline(entries).alias("field_name", "value"))
        .groupBy(
            *field_keys,
            F.substring_index(F.schema_of_variant("value"), "<", 1).alias("kind"),
        )
        .agg(
            F.count("*").alias("present"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
        .groupBy(*field_keys)
        .agg(
            F.sum(present_count).alias("present"),
            *(
                sum_or_zero(F.when(condition, present_count)).alias(name)
                for name, condition in type_conditions.items()
            ),
            F.min("first_ts_ms").alias("first_ts_ms"),
            F.max("last_ts_ms").alias("last_ts_ms"),
        )
    )
    # Dynamically generated field names can have unbounded cardinality; the totals have one row per declared table.
    field_stats = materialize(field_stats, "fields")
    totals = field_stats.filter("field_name IS NULL").select(
        "source_table", present_count.alias("all_rows")
    )
    return (
        field_stats.filter("field_name IS NOT NULL")
        .join(F.broadcast(totals), "source_table")
        .withColumns(
            {"declared": is_declared, "absent": F.col("all_rows") - present_count}
        )
        .select(
            *field_keys,
            "declared",
            "present",
            "absent",
            *type_conditions,
            "first_ts_ms",
            "last_ts_ms",
        )
    )


def _deduplicate_entries(fields: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last occurrence of each duplicate key."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)
    deduplicated_entries = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated_entries
    )


def get_field_changes(
    bronze: DataFrame,
    specs: Sequence[TableSpec],
    ignored_fields: Collection[str] = METADATA_FIELDS,
) -> DataFrame:
    """Return an audit trail with one row per update and changed field, with old and new values as strings."""
    comparison = RowImageComparison(specs, ignored_fields)

    def format_value(image: str, name: str) -> Column:
        value = F.col(f"{image}.{name}")
        return (
            (to_money(value) if comparison.fields[name] == "double" else value)
            .cast("string")
            .alias(f"{image}_value")
        )

    field_name = F.col("field_name")
    values = first_match(
        (field_name == x, F.struct(format_value("old", x), format_value("new", x)))
        for x in comparison.fields
    )
    return (
        _get_updates(bronze, comparison)
        .withColumn(
            "field_name",
            F.explode(F.array_remove(F.split(comparison.differing(), ","), "")),
        )
        .withColumn("values", values)
        .select(
            "source_table",
            *(f"new.{key}" for key in get_common_keys(specs)),
            *POSITION_COLUMNS,
            field_name,
            "values.*",
        )
        .distinct()
    )


def count_noop_updates(
    bronze: DataFrame,
    specs: Sequence[TableSpec],
    ignored_fields: Collection[str] = METADATA_FIELDS,
) -> DataFrame:
    """Count updates that changed no declared field, per table and day. These are avoidable load on the lake."""
    comparison = RowImageComparison(specs, ignored_fields)
    return (
        _get_updates(bronze, comparison)
        .groupBy("source_table", utc_date("ts_ms").alias("change_date"))
        .agg(
            F.count("*").alias("updates"),
            F.count_if(comparison.differing() == "").alias("empty"),
        )
        .withColumn("empty_pct", 100 * F.col("empty") / F.col("updates"))
    )


def find_before_image_mismatches(
    bronze: DataFrame,
    specs: Sequence[TableSpec],
    ignored_fields: Collection[str] = METADATA_FIELDS,
) -> DataFrame:
    """Find updates and deletes whose before image differs from the previous after image, indicating a lost change.

    Redelivered changes are deduplicated to their earliest timestamp. Nearly all before images match the
    previous JSON string exactly, so only those that differ are parsed.
    """
    key_columns = ["source_table", *get_common_keys(specs)]
    comparison = RowImageComparison(specs, ignored_fields)
    sampled_keys = get_change_keys(
        bronze.sample(fraction=1 / _SAMPLE_STRIDE, seed=0), specs
    )
    ordering = build_commit_ordering(
        sampled_keys, key_columns, limit=SKEW_THRESHOLD_ROWS // _SAMPLE_STRIDE
    )
    keyed_changes = get_change_keys(bronze, specs, keep=["before_json", "after_json"])
    deduplicated_changes = get_earliest_per_key(
        ordering.gather(keyed_changes), [*key_columns, "lsn"], ["ts_ms"]
    )
    candidates = with_lag(
        deduplicated_changes,
        ordering,
        previous_op="op",
        previous_lsn="lsn",
        left_behind="after_json",
    ).filter(
        "op IN ('u', 'd') AND previous_op <> 'd' AND NOT before_json <=> left_behind"
    )
    return (
        comparison.with_images(candidates, old="left_behind", new="before_json")
        .filter("new IS NOT NULL")
        .select(
            *key_columns,
            "lsn",
            "op",
            "ts_ms",
            "previous_lsn",
            comparison.differing().alias("differing"),
        )
        .filter("differing <> ''")
    )


def _get_updates(bronze: DataFrame, comparison: RowImageComparison) -> DataFrame:
    """Return valid updates that have a non-null key and both row images."""
    updates = bronze.filter(is_valid_change(comparison.specs)).filter("op = 'u'")
    required_columns = [
        "old",
        *(f"new.{key}" for key in get_common_keys(comparison.specs)),
    ]
    return comparison.with_images(updates, old="before_json", new="after_json").filter(
        all_not_null(required_columns)
    )
