from dataclasses import replace

from changemill.operators.state import (
    apply_changes,
    get_earliest_per_key,
    get_latest_per_key,
    compute_net_changes,
    broadcast_upsert,
)
from changemill.spec import POSITION_COLUMNS
from tests.builders import CITIES, generate_city_changes, frame
from tests.comparison import assert_same_rows, get_physical_plan
from tests.plain import city_state


def test_rows_are_ordered_by_timestamp_then_lsn_with_nulls_first(spark):
    positions = [(20, 3), (20, 4), (19, 99), (None, 100), (20, None)]
    df = frame(
        spark,
        "id int, ts_ms bigint, lsn bigint",
        [(1, *position) for position in positions],
    )
    assert_same_rows(get_latest_per_key(df, ["id"]), [(1, 20, 4)])
    assert_same_rows(get_earliest_per_key(df, ["id"]), [(1, None, 100)])


def test_latest_per_key_returns_whole_row_for_nullable_composite_key(spark):
    rows = [
        (1, None, 1, "old"),
        (1, None, 2, None),
        (1, 2, 1, "other"),
        (None, None, 1, "keyless"),
    ]
    df = frame(spark, "a int, b int, seq int, value string", rows * 2)
    assert_same_rows(get_latest_per_key(df, ["a", "b"], ["seq"]), rows[1:])


def test_latest_per_key_uses_partial_aggregation_before_shuffle(spark):
    plan = get_physical_plan(
        get_latest_per_key(
            frame(spark, CITIES.change_fields, generate_city_changes(0)), ["id"]
        )
    )
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_apply_changes_upserts_deletes_and_preserves_unaffected_rows(spark):
    current_df = frame(
        spark, CITIES.fields, [(1, "Oslo", "a"), (2, "Oslo", "b"), (3, "Oslo", "c")]
    )
    changes = [
        ("d", 5, 1, 1, None, None),
        ("u", 7, 3, 2, "Lima", None),
        ("u", 6, 2, 2, "Rome", "x"),
        ("r", 1, 4, 4, "Kyiv", "y"),
        ("d", 8, 5, 9, None, None),
        ("c", 9, 6, None, "Bern", "z"),
    ]
    actual_df = apply_changes(
        current_df, frame(spark, CITIES.change_fields, changes), CITIES
    )
    assert_same_rows(actual_df, [(2, "Lima", None), (3, "Oslo", "c"), (4, "Kyiv", "y")])


def test_apply_changes_builds_state_without_existing_table(spark):
    changes = generate_city_changes(1)
    assert_same_rows(
        apply_changes(None, frame(spark, CITIES.change_fields, changes), CITIES),
        city_state(changes),
    )


def test_apply_changes_matches_rows_on_composite_key(spark):
    changes = [
        ("c", 1, 1, 1, "Oslo", "a"),
        ("c", 2, 2, 1, "Rome", "b"),
        ("d", 3, 3, 1, "Oslo", None),
    ]
    spec = replace(CITIES, keys=("id", "city"))
    assert_same_rows(
        apply_changes(None, frame(spark, spec.change_fields, changes), spec),
        [(1, "Rome", "b")],
    )


def test_broadcast_upsert_matches_full_recompute(spark):
    changes = generate_city_changes(2, keys=100)
    old_df, new_df = (
        frame(spark, CITIES.change_fields, batch)
        for batch in (changes[40:], changes[:40])
    )
    upserted_df = broadcast_upsert(
        get_latest_per_key(old_df, ["id"]), new_df, ["id"], POSITION_COLUMNS
    )
    assert_same_rows(upserted_df, get_latest_per_key(old_df.union(new_df), ["id"]))


def test_net_changes_exclude_unchanged_rows(spark):
    old_df = frame(
        spark, CITIES.fields, [(1, None, None), (2, "Oslo", None), (3, None, None)]
    )
    new_df = frame(
        spark, CITIES.fields, [(1, None, None), (2, None, None), (4, None, None)]
    )
    assert_same_rows(
        compute_net_changes(old_df, new_df, CITIES).select("id", "op"),
        [(2, "u"), (3, "d"), (4, "c")],
    )
