import pytest

from changemill import StreamSettings, TableSpec
from changemill.sources.topics import build_kafka_options
from changemill.spec import get_common_keys, get_union_fields


@pytest.mark.parametrize(
    ("declaration", "complaint"),
    [
        (dict(name="../up", fields={"id": "bigint"}), "names must be"),
        (dict(name="t", fields={"id": "bigint", "lsn": "bigint"}), "reserved"),
        (dict(name="t", fields={"id": "bigint"}, keys=()), "needs a key"),
        (dict(name="t", fields={"id": "bigint"}, tracked=("city",)), "not declared"),
    ],
)
def test_invalid_table_spec_is_rejected(declaration, complaint):
    with pytest.raises(ValueError, match=complaint):
        TableSpec(**declaration)


def test_union_rejects_tables_with_conflicting_types_or_keys():
    bigint_key_spec = TableSpec("a", {"id": "bigint"})
    with pytest.raises(ValueError, match="both bigint and string"):
        get_union_fields([bigint_key_spec, TableSpec("b", {"id": "string"})])
    with pytest.raises(ValueError, match="different keys"):
        get_common_keys(
            [bigint_key_spec, TableSpec("c", {"code": "string"}, keys=("code",))]
        )


def test_only_checked_keeps_key_and_fields_referenced_by_rules():
    spec = TableSpec(
        "t",
        {"id": "int", "units": "int", "unit": "string"},
        rules={"held": "abs(UNITS) < 9"},
    )
    assert spec.only_checked() == TableSpec(
        "t", {"id": "int", "units": "int"}, rules=spec.rules
    )


def test_environment_variables_override_settings():
    environment = {
        "CHANGEMILL_MAX_FILES_PER_TRIGGER": "7",
        "CHANGEMILL_TOPIC_PATTERN": "x",
    }
    assert StreamSettings.from_environment(environment) == StreamSettings(
        max_files_per_trigger=7, topic_pattern="x"
    )


def test_kafka_options_start_from_earliest_limit_offsets_and_tolerate_data_loss():
    options = build_kafka_options(
        StreamSettings(
            kafka_bootstrap="broker.example.org:9092", topic_pattern="shop.*"
        )
    )
    assert options == {
        "kafka.bootstrap.servers": "broker.example.org:9092",
        "subscribePattern": "shop.*",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50000",
        "failOnDataLoss": "false",
    }
