"""All envelopes in this module, including the malformed ones, are synthetic test data."""

import json
from datetime import date

from changemill.operators.changes import flatten
from changemill.operators.envelope import (
    RECORD_FIELDS,
    dead_letters,
    decode,
    decode_headers,
    encode,
)
from changemill.shop import CUSTOMERS, ORDERS, SOURCE_METADATA, SHOP_TABLES
from changemill.sources.topics import TOPIC_RECORD_FIELDS, from_kafka_rows
from tests.builders import (
    START_MS,
    make_bronze_df,
    make_change,
    make_customer,
    make_envelope,
    frame,
    ms_to_datetime,
    order,
    generate_shop_changes,
)
from tests.comparison import assert_same_rows, get_physical_plan

VALID_ENVELOPE = make_envelope("orders", "c", 7, order(1))


def values(spark, *messages):
    return frame(spark, "msg_value string", [(message,) for message in messages])


def override_envelope_fields(**fields):
    return json.dumps(json.loads(VALID_ENVELOPE) | fields)


def test_decode_is_insensitive_to_whitespace_escapes_and_field_order(spark):
    reformatted = json.dumps(
        json.loads(VALID_ENVELOPE), indent=2, sort_keys=True
    ).replace("orders", r"\u006frders")
    for row in decode(values(spark, VALID_ENVELOPE, reformatted)).collect():
        assert (row.op, row.ts_ms, row.source_table, row.lsn) == (
            "c",
            START_MS + 7,
            "orders",
            7,
        )
        assert (row.before_json, json.loads(row.after_json), row.ingest_date) == (
            None,
            order(1),
            date(2025, 9, 1),
        )


def test_decode_returns_nulls_unless_message_is_single_json_object(spark):
    truncated = [VALID_ENVELOPE[:length] for length in range(len(VALID_ENVELOPE))]
    malformed = [
        *truncated,
        None,
        "null",
        "12",
        f"[{VALID_ENVELOPE}]",
        f"{VALID_ENVELOPE} x",
        f"{VALID_ENVELOPE},{VALID_ENVELOPE}",
        VALID_ENVELOPE.replace('"', "'"),
    ]
    malformed += [
        f"{VALID_ENVELOPE},null] junk",
        f"{VALID_ENVELOPE},{{}}]",
        "{1e5: 1}",
        '{"op": "c", "x": 01.1234567}',
        '{"x": 1e5.5}',
    ]
    assert_same_rows(decode(values(spark, *malformed)), [(None,) * 7] * len(malformed))
    assert_same_rows(
        decode_headers(values(spark, *malformed)), [(None,) * 4] * len(malformed)
    )


def test_invalid_ts_ms_becomes_null_without_affecting_other_fields(spark):
    records_df = values(
        spark,
        *(
            override_envelope_fields(ts_ms=ts_ms)
            for ts_ms in ("n/a", "12", 1.5, 2**70, [1], None)
        ),
    )
    assert_same_rows(
        decode(records_df).select("ts_ms", "ingest_date", "op", "lsn").distinct(),
        [(None, None, "c", 7)],
    )


def test_decode_preserves_numeric_precision_and_string_values(spark):
    numbers = (
        "1234567890.123456789012",
        "1e400",
        "-0.10000000000000000001",
        "12345678901234567890.5",
        "1E-400",
    )
    images = [
        f'{{"id":1,"note":"a \\"1e5\\" 2.5","n":{number},"more":[{number},7]}}'
        for number in numbers
    ]
    bronze_df = decode(
        values(
            spark,
            *(
                VALID_ENVELOPE.replace(json.dumps(order(1)), image)
                for image in (*images, "[1e400]")
            ),
        )
    )
    assert_same_rows(
        bronze_df.select("op", "lsn", "after_json"),
        [("c", 7, image) for image in (*images, "[1e400]")],
    )


def test_json_encoded_string_is_not_parsed_as_row_image(spark):
    bronze_df = decode(
        values(spark, override_envelope_fields(after=json.dumps(order(1))))
    )
    assert json.loads(bronze_df.first().after_json) == json.dumps(order(1))
    assert flatten(bronze_df, [ORDERS]).first().id is None


def test_decode_keeps_kafka_metadata_and_drops_message_key(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    bronze_df = decode(
        from_kafka_rows(
            frame(
                spark,
                schema,
                [(b"k", VALID_ENVELOPE.encode(), "t", 2, 2**40, ms_to_datetime(5))],
            )
        )
    )
    assert "msg_key" not in bronze_df.columns
    assert_same_rows(
        bronze_df.select(*RECORD_FIELDS, "op"),
        [("t", 2, 2**40, ms_to_datetime(5), "c")],
    )


def test_dead_letters_report_first_matching_reason(spark):
    expected_reasons = {
        None: "tombstone",
        VALID_ENVELOPE[:-1]: "not_json_object",
        f"{VALID_ENVELOPE},null] junk": "not_json_object",
        make_envelope("Orders", "x", 1, None): "unknown_table",
        override_envelope_fields(op=None, ts_ms=None): "unknown_op",
        override_envelope_fields(ts_ms="n/a", after=None): "no_position",
        override_envelope_fields(op="d"): "no_key",
        override_envelope_fields(after={"id": "1"}): "no_key",
    }
    records = [
        dict(topic="t", kafka_partition=0, kafka_offset=offset, msg_value=message)
        for offset, message in enumerate([*expected_reasons, VALID_ENVELOPE])
    ]
    dead_letters_df = dead_letters(
        frame(spark, TOPIC_RECORD_FIELDS, records * 2), SHOP_TABLES
    )
    assert_same_rows(
        dead_letters_df.select("msg_value", "reason"), expected_reasons.items()
    )


def test_flatten_uses_before_image_for_deletes(spark):
    history = [("c", "Oslo"), ("u", "Rome"), ("d", "Rome")]
    messages = [
        make_envelope("customers", op, lsn, make_customer(1, city=city))
        for lsn, (op, city) in enumerate(history)
    ]
    assert_same_rows(
        flatten(decode(values(spark, *messages)), [CUSTOMERS]).select("op", "city"),
        history,
    )


def test_type_mismatch_becomes_null_without_affecting_other_fields(spark):
    statuses = [
        (5, None),
        (1.5e30, None),
        (True, None),
        ({"a": 1}, None),
        ([], None),
        ("5", "5"),
        ("{}", "{}"),
    ]
    rows = [
        ("orders", "u", i, order(i, status=raw_status, total_amount="9"))
        for i, (raw_status, _) in enumerate(statuses)
    ]
    typed_df = flatten(make_bronze_df(spark, *rows), [ORDERS]).select(
        "id", "status", "total_amount", "customer_id"
    )
    assert_same_rows(
        typed_df, [(i, status, None, 1) for i, (_, status) in enumerate(statuses)]
    )


def test_flatten_ignores_undeclared_tables_and_fields_of_other_tables(spark):
    rows = [
        ("orders", None, 1, order(1, city="Oslo")),
        ("orders", "u", 2, "no json"),
        ("audit", "c", 3, order(3)),
    ]
    assert_same_rows(
        flatten(make_bronze_df(spark, *rows), SHOP_TABLES).select("id", "city"),
        [(1, None), (None, None)],
    )


def test_filters_on_typed_fields_do_not_reparse_json(spark):
    typed_df = flatten(make_bronze_df(spark, ("orders", "c", 1, order(1))), [ORDERS])
    assert (
        get_physical_plan(typed_df.filter("id > 0 AND status = 'paid'")).count(
            "from_json("
        )
        == 1
    )


def test_encode_decode_round_trip_returns_distinct_changes(spark):
    edge_case_change = make_change(
        "u", 1, order(2**62, status='two\nlines, "quotes", \\ and ☃')
    )
    changes_df = frame(
        spark,
        ORDERS.change_fields,
        [*generate_shop_changes("orders", 1, 100, 600_000), edge_case_change],
    )
    decoded_df = flatten(decode(encode(changes_df, ORDERS, SOURCE_METADATA)), [ORDERS])
    assert_same_rows(decoded_df.drop("source_table"), changes_df.distinct())
