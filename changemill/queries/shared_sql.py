"""Shared DuckDB SQL for expected results. Uses no library code, so it serves as an independent check."""

FIELDS = {
    "customers": ("id", "name", "email", "city", "tier", "created_at", "updated_at"),
    "products": ("id", "name", "category", "price", "created_at"),
    "orders": (
        "id",
        "customer_id",
        "status",
        "total_amount",
        "created_at",
        "updated_at",
    ),
    "order_items": ("id", "order_id", "product_id", "quantity", "unit_price"),
}
ALL_FIELDS = (
    "id, name, email, city, tier, category, price, customer_id, status, total_amount, "
    "order_id, product_id, quantity, unit_price, created_at, updated_at"
)
INTEGER_FIELD_TYPES = {
    **dict.fromkeys(("id", "customer_id", "order_id", "product_id"), "BIGINT"),
    "quantity": "INT",
}
MONEY_FIELDS = ("price", "total_amount", "unit_price")

RULES = {
    "customers": {
        "id_not_null": "id IS NOT NULL",
        "email_format": r"regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')",
    },
    "products": {"id_not_null": "id IS NOT NULL", "price_positive": "price > 0"},
    "orders": {
        "id_not_null": "id IS NOT NULL",
        "customer_fk_present": "customer_id IS NOT NULL",
        "amount_non_negative": "total_amount >= 0",
        "status_known": "status IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded')",
    },
    "order_items": {
        "id_not_null": "id IS NOT NULL",
        "quantity_positive": "quantity > 0",
        "unit_price_positive": "unit_price > 0",
    },
}
CHANGE_TABLES = {
    "customers": "customer_changes",
    "products": "product_changes",
    "orders": "order_changes",
    "order_items": "order_item_changes",
}

IS_DECLARED_TABLE = f"source_table IN {tuple(FIELDS)}"
IS_WELL_FORMED = f"{IS_DECLARED_TABLE} AND op IN ('c', 'u', 'r', 'd') AND ts_ms IS NOT NULL AND lsn IS NOT NULL"
IS_SHOP_TOPIC = f"topic IN {tuple(f'shop.public.{table}' for table in FIELDS)}"
ORDER_DATE = r"try_cast(regexp_extract(created_at, '^\d{4}-\d\d-\d\d') AS DATE)"
TABLE_NAMES = f"(SELECT unnest({list(FIELDS)}) AS source_table)"


def to_cents(amount: str) -> str:
    """Return SQL that converts an amount to integer cents."""
    return f"round({amount} * 100)::HUGEINT"


def from_cents(cent_amount: str) -> str:
    """Return SQL that converts integer cents to a DOUBLE amount."""
    return f"({cent_amount})::DOUBLE / 100"


LINE_CENTS = f"quantity * {to_cents('unit_price')}"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero to ``places`` decimals."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    scaled_quotient = (
        f"(2 * abs({dividend}) * {10**places} + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({scaled_quotient}))::DOUBLE / {10**places}"


def timestamp_from_ms(ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp."""
    return f"make_timestamptz(({ms}) * 1000)"


def is_latest_per_key(keys: str, order_by: str = "ts_ms DESC, lsn DESC") -> str:
    """Return a QUALIFY predicate that keeps each key's first row by ``order_by``, by default its latest change."""
    return f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def json_object(text: str) -> str:
    """Return SQL that evaluates to ``text`` if it is a JSON object, otherwise NULL."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def json_integer(document: str, path: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that extracts the JSON integer at ``path``, or NULL if it is not an integer that fits ``sql_type``."""
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(json_extract_string({document}, '$.{path}') AS {sql_type}) END"


def extract_typed_field(document: str, field: str) -> str:
    """Return SQL that extracts a schema field from a JSON object, or NULL on a type mismatch."""
    if field in INTEGER_FIELD_TYPES:
        return json_integer(document, field, INTEGER_FIELD_TYPES[field])
    json_types, cast = (
        ("'BIGINT', 'UBIGINT', 'DOUBLE'", "::DOUBLE")
        if field in MONEY_FIELDS
        else ("'VARCHAR'", "")
    )
    value = f"json_extract_string({document}, '$.{field}'){cast}"
    return f"CASE WHEN json_type({document}, '$.{field}') IN ({json_types}) THEN {value} END"


def get_failed_rules(table: str) -> str:
    """Return SQL that lists the quality rules a change to ``table`` fails. Deletes are exempt."""
    rule_checks = (
        f"CASE WHEN op <> 'd' AND ({rule}) IS NOT TRUE THEN '{name}' END"
        for name, rule in RULES[table].items()
    )
    return f"list_filter([{', '.join(rule_checks)}], lambda name: name IS NOT NULL)"


def valid_changes(table: str) -> str:
    """Return a subquery of a table's deduplicated, valid changes with a non-null id."""
    return f"(SELECT DISTINCT * FROM {CHANGE_TABLES[table]} WHERE id IS NOT NULL AND len({get_failed_rules(table)}) = 0)"


def decode_records(records: str) -> str:
    """Return a subquery that parses each record's CDC envelope and adds the bronze columns."""
    return f"""(
    SELECT *,
      json_extract_string(envelope, '$.op') AS op,
      {json_integer("envelope", "ts_ms")} AS ts_ms,
      json_extract_string(envelope, '$.source.table') AS source_table,
      {json_integer("envelope", "source.lsn")} AS lsn,
      nullif(json_extract(envelope, '$.before')::VARCHAR, 'null') AS before_json,
      nullif(json_extract(envelope, '$.after')::VARCHAR, 'null') AS after_json,
      epoch_ms(ts_ms)::DATE AS ingest_date
    FROM (SELECT *, {json_object("msg_value")} AS envelope FROM {records}))"""


SHOP_RECORDS = f"(SELECT * FROM cdc_records WHERE {IS_SHOP_TOPIC})"
LANDED_LINES = r"""(
    SELECT regexp_replace(msg_value, '[\r\n]', ' ', 'g') AS msg_value FROM cdc_records WHERE msg_value IS NOT NULL)"""


def flatten_bronze(bronze: str) -> str:
    """Return a subquery of bronze rows for the declared tables, with row images flattened into typed columns."""
    columns = (
        f"CASE WHEN source_table IN {[table for table in FIELDS if field in FIELDS[table]]} "
        f"THEN {extract_typed_field('image', field)} END AS {field}"
        for field in ALL_FIELDS.split(", ")
    )
    image = json_object("CASE WHEN op = 'd' THEN before_json ELSE after_json END")
    return f"(SELECT *, {', '.join(columns)} FROM (SELECT *, {image} AS image FROM {bronze} WHERE {IS_DECLARED_TABLE}))"


def validated_log_ctes(bronze: str = "bronze_log") -> str:
    """Return the CTEs that validate the bronze log.

    ``sound`` holds the well-formed rows, with their failed rules in ``broken``.
    ``effective`` holds the deduplicated, valid changes with a non-null id.
    """
    failed_rule_cases = " ".join(
        f"WHEN '{table}' THEN {get_failed_rules(table)}" for table in FIELDS
    )
    return f"""
sound AS (SELECT *, CASE source_table {failed_rule_cases} END AS broken FROM {flatten_bronze(bronze)} WHERE {IS_WELL_FORMED}),
effective AS (
  SELECT DISTINCT source_table, op, ts_ms, lsn, {ALL_FIELDS} FROM sound WHERE id IS NOT NULL AND len(broken) = 0)"""


def versions(changes: str, tracked_columns: str = "name, email, city, tier") -> str:
    """Return a subquery of the changes that start an SCD2 version, with their validity intervals."""
    return f"""(
    SELECT *, {timestamp_from_ms("ts_ms")} AS effective_from, {timestamp_from_ms("closed_ms")} AS effective_to,
      closed_ms IS NULL AS is_current
    FROM (
      SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, lsn) AS closed_ms
      FROM (
        SELECT * FROM {changes}
        WINDOW w AS (PARTITION BY id ORDER BY ts_ms, lsn)
        QUALIFY op = 'd' OR lag(op, 1, 'd') OVER w = 'd' OR lag(({tracked_columns})) OVER w IS DISTINCT FROM ({tracked_columns})))
    WHERE op <> 'd')"""


def rebuilt_silver_ctes(bronze: str = "bronze_log") -> str:
    """Return the CTEs from ``validated_log_ctes``, plus ``silver`` (all rows) and one ``silver_<table>`` per table."""
    table_ctes = ",\n".join(
        f"silver_{table} AS (SELECT * FROM silver WHERE source_table = '{table}')"
        for table in FIELDS
    )
    return f"""{validated_log_ctes(bronze)},
silver AS (
  SELECT source_table, {ALL_FIELDS}, effective_from, effective_to, is_current
  FROM {versions("(SELECT * FROM effective WHERE source_table = 'customers')")}
  UNION ALL
  SELECT source_table, {ALL_FIELDS}, NULL, NULL, NULL FROM effective WHERE source_table <> 'customers'
  QUALIFY {is_latest_per_key("source_table, id")} AND op <> 'd'),
{table_ctes}"""


def merged(table: str, changes: str | None = None) -> str:
    """Return a subquery that merges the latest change per key into a silver table, using valid changes by default."""
    columns = ", ".join(FIELDS[table])
    changes = changes or valid_changes(table)
    return f"""(
    SELECT {columns} FROM silver_{table} ANTI JOIN {changes} USING (id)
    UNION ALL
    SELECT {columns} FROM {changes} QUALIFY {is_latest_per_key("id")} AND op <> 'd')"""
