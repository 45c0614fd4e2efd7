"""CDC envelope encoding and decoding: ``{"before": ..., "after": ..., "source": {...}, "op": ..., "ts_ms": ...}``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import (
    all_not_null,
    first_match,
    is_delete,
    case_by_source_table,
)
from changemill.functions.dates import utc_date
from changemill.operators.changes import is_from_tables
from changemill.operators.ordered import build_commit_ordering, with_lag
from changemill.operators.payload import (
    unescape_decimals,
    escape_decimals,
    with_parsed_json,
)
from changemill.spec import (
    CHANGE_HEADER,
    OPS,
    POSITION_COLUMNS,
    TableSpec,
    to_ddl,
    get_union_fields,
)

KAFKA_POSITION_COLUMNS = ("topic", "kafka_partition", "kafka_offset")
RECORD_FIELDS = {
    "topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_ts": "timestamp",
}

_HEADER_SCHEMA = "op string, ts_ms bigint, source struct<table string, lsn bigint>"


def decode(records: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Decode the string or binary envelopes in ``msg_value`` into bronze rows.

    Each record produces one row, with nulls for values that cannot be decoded. Row images stay JSON strings with
    full numeric precision, so source schema changes never break ingestion. The Kafka position and timestamp
    columns are passed through if present, along with the columns in ``keep``.
    """
    escaped = records.withColumn(
        "_text", escape_decimals(F.col("msg_value").cast("string"))
    )
    return with_parsed_json(
        escaped,
        "_envelope",
        "_text",
        f"struct<{_HEADER_SCHEMA}, before string, after string>",
    ).select(
        *(name for name in RECORD_FIELDS if name in records.columns),
        *_header_columns(),
        _json_text("before").alias("before_json"),
        _json_text("after").alias("after_json"),
        utc_date("_envelope.ts_ms").alias("ingest_date"),
        *keep,
    )


def decode_headers(records: DataFrame) -> DataFrame:
    """Decode only ``op``, ``ts_ms``, ``source_table`` and ``lsn``. Skipping the row images is much faster."""
    return with_envelope(records, _HEADER_SCHEMA).select(*_header_columns())


def with_envelope(records: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse the given fields of ``msg_value`` into an ``_envelope`` struct, or null if it is not a JSON object."""
    with_text = records.withColumn("_text", F.col("msg_value").cast("string"))
    return with_parsed_json(with_text, "_envelope", "_text", f"struct<{fields_ddl}>")


def _header_columns() -> list[Column | str]:
    source = F.col("_envelope.source")
    op = unescape_decimals(F.col("_envelope.op"))
    table = unescape_decimals(source["table"])
    return [
        op.alias("op"),
        "_envelope.ts_ms",
        table.alias("source_table"),
        source["lsn"].alias("lsn"),
    ]


def _json_text(field: str) -> Column:
    """Return an envelope field as JSON text. Strings are re-quoted so they cannot be mistaken for row images."""
    value = F.col(f"_envelope.{field}")
    text = F.col("_text")
    quoted = F.to_json(
        F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant")
    )
    is_object = value.startswith('{"') & ~text.contains('"{')
    is_string = F.when(value.isNull() | is_object, False).otherwise(
        quoted.startswith('"')
    )
    return F.when(is_string, quoted).otherwise(unescape_decimals(value))


def dead_letters(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return records that cannot be loaded into silver, one per Kafka position, with the first failure reason."""
    checks = {
        "tombstone": F.isnotnull("msg_value"),
        "not_json_object": F.isnotnull("_envelope"),
        "unknown_table": is_from_tables(specs),
        "unknown_op": F.col("op").isin(*OPS),
        "no_position": all_not_null(POSITION_COLUMNS),
        "no_key": case_by_source_table(
            {
                spec.name: all_not_null(f"_key.{key}" for key in spec.keys)
                for spec in specs
            }
        ),
    }
    reason = first_match(
        (~check.eqNullSafe(True), name) for name, check in checks.items()
    )
    key_schema = (
        f"struct<{to_ddl(get_union_fields(spec.only_keys() for spec in specs))}>"
    )
    return (
        with_envelope(
            records, f"{_HEADER_SCHEMA}, before {key_schema}, after {key_schema}"
        )
        .select("*", *_header_columns())
        .withColumn(
            "_key",
            F.when(is_delete(), F.col("_envelope.before")).otherwise(
                F.col("_envelope.after")
            ),
        )
        .select(*KAFKA_POSITION_COLUMNS, reason.alias("reason"), "msg_value")
        .filter("reason IS NOT NULL")
        .distinct()
    )


def encode(
    changes: DataFrame, spec: TableSpec, source_metadata: Mapping[str, str]
) -> DataFrame:
    """Encode each distinct typed change as an envelope in ``msg_value``, as a CDC connector would emit it.

    An update's ``before`` is the row image from the previous change to the same key. ``source_metadata`` holds
    the constant fields of the ``source`` block.
    """
    ordering = build_commit_ordering(changes, spec.keys, tie_breaks=["_image"])
    deduplicated = ordering.gather(changes.select(*spec.change_fields)).distinct()
    with_image = deduplicated.select(
        *spec.keys, *CHANGE_HEADER, F.struct(*spec.fields).alias("_image")
    )

    is_keyed_update = (F.col("op") == "u") & all_not_null(spec.keys)
    source_literals = (
        F.lit(value).alias(name)
        for name, value in {**source_metadata, "table": spec.name}.items()
    )
    envelope = F.struct(
        F.when(is_delete(), F.col("_image"))
        .when(is_keyed_update, F.col("_former"))
        .alias("before"),
        F.when(~is_delete(), F.col("_image")).alias("after"),
        F.struct(*source_literals, *POSITION_COLUMNS).alias("source"),
        "op",
        "ts_ms",
    )
    return with_lag(with_image, ordering, _former="_image").select(
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("msg_value")
    )
