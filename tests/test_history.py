import pytest

from changemill import Lake
from changemill.operators.history import (
    VERSION_FIELDS,
    spans_to_dimension,
    build_dimension,
    extend_dimension,
    merge_latest_changes,
    revise_spans,
    build_version_spans,
)
from changemill.operators.ordered import build_commit_ordering
from changemill.plans.dimensions import ImportedDimension
from changemill.reports.integrity import history_faults
from tests.builders import CITIES, generate_city_changes, frame, ms_to_datetime
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.plain import city_versions

DIMENSION_FIELDS = {**CITIES.fields, **VERSION_FIELDS}


def make_city_changes_df(spark, *events):
    """Build a DataFrame of changes for key 1 from (op, ts_ms, city) tuples."""
    changes = [
        (op, ts_ms, lsn, 1, city, None) for lsn, (op, ts_ms, city) in enumerate(events)
    ]
    return frame(spark, CITIES.change_fields, changes)


def versions(*spans):
    """Build SCD2 rows for key 1 from (city, start_ms, end_ms) tuples."""
    return [
        (
            1,
            city,
            None,
            ms_to_datetime(start_ms),
            ms_to_datetime(end_ms),
            end_ms is None,
        )
        for city, start_ms, end_ms in spans
    ]


def test_noop_update_opens_no_version_but_reinsert_does(spark):
    changes_df = make_city_changes_df(
        spark,
        ("c", 1, "Oslo"),
        ("u", 2, "Oslo"),
        ("d", 3, "Oslo"),
        ("d", 4, None),
        ("c", 5, "Oslo"),
    )
    assert_same_rows(
        build_dimension(changes_df, CITIES), versions(("Oslo", 1, 3), ("Oslo", 5, None))
    )


def test_versions_within_same_millisecond_are_preserved(spark):
    changes_df = make_city_changes_df(
        spark, ("c", 1, "Oslo"), ("u", 1, None), ("u", 1, "Rome")
    )
    assert_same_rows(
        build_dimension(changes_df, CITIES),
        versions(("Oslo", 1, 1), (None, 1, 1), ("Rome", 1, None)),
    )


@pytest.mark.parametrize(
    "crowded_from", [1, 100, 10**6], ids=["all sliced", "one sliced", "none sliced"]
)
def test_history_matches_sequential_replay(spark, crowded_from):
    changes = generate_city_changes(3)
    changes_df = frame(spark, CITIES.change_fields, changes)
    spans_df = build_version_spans(
        changes_df,
        CITIES,
        build_commit_ordering(changes_df, ["id"], limit=crowded_from),
    )
    assert_same_rows(spans_to_dimension(spans_df, CITIES), city_versions(changes))


@pytest.mark.parametrize("late", [5, 150])
def test_revising_with_late_changes_matches_full_rebuild(spark, late):
    changes = generate_city_changes(late)
    journal_df, late_df = (
        frame(spark, CITIES.change_fields, batch)
        for batch in (changes[late:], changes[:late])
    )
    revised_df = revise_spans(
        build_version_spans(journal_df, CITIES), journal_df, late_df, CITIES
    )
    assert_same_rows(spans_to_dimension(revised_df, CITIES), city_versions(changes))


def test_merge_latest_changes_opens_keeps_and_closes_versions(spark):
    dimension_df = None
    for batch, expected in [
        ([("c", 1, "Oslo")], [("Oslo", 1, None)]),
        ([("u", 2, "Lima"), ("u", 3, "Rome")], [("Oslo", 1, 3), ("Rome", 3, None)]),
        ([("u", 4, "Rome")], [("Oslo", 1, 3), ("Rome", 3, None)]),
        ([("d", 5, "Rome")], [("Oslo", 1, 3), ("Rome", 3, 5)]),
    ]:
        merged_rows = collect_sorted_rows(
            merge_latest_changes(
                dimension_df, make_city_changes_df(spark, *batch), CITIES
            )
        )
        assert_same_rows(merged_rows, versions(*expected))
        dimension_df = frame(spark, DIMENSION_FIELDS, merged_rows)


def test_merge_with_multiple_current_rows_closes_only_those_that_differ(spark):
    dimension_df = frame(
        spark,
        DIMENSION_FIELDS,
        versions(("Oslo", 1, None), ("Oslo", 1, None), ("Rome", 2, None)),
    )
    merged_df = merge_latest_changes(
        dimension_df, make_city_changes_df(spark, ("u", 9, "Oslo")), CITIES
    )
    assert_same_rows(
        merged_df, versions(("Oslo", 1, None), ("Oslo", 1, None), ("Rome", 2, 9))
    )


def test_extending_in_order_matches_full_rebuild_and_separates_late_changes(spark):
    changes = generate_city_changes(4)
    late_change = ("u", 0, -1, 0, "Lima", "late")
    initial_changes = [x for x in changes if x[1] < 300_000]
    new_changes = [x for x in changes if x[1] >= 300_000]
    batch_df = frame(
        spark, CITIES.change_fields, [*new_changes, late_change, late_change]
    )
    extended_df, late_df = extend_dimension(
        frame(spark, DIMENSION_FIELDS, city_versions(initial_changes)), batch_df, CITIES
    )
    assert_same_rows(extended_df, city_versions(changes))
    assert_same_rows(late_df, [late_change])


@pytest.mark.parametrize(
    "apply", [ImportedDimension.merge_last, ImportedDimension.extend]
)
def test_batch_rewrites_only_affected_key_ranges_of_imported_dimension(
    spark, tmp_path, apply
):
    existing_rows = [
        (key, "Oslo", None, ms_to_datetime(1), None, True) for key in range(20_000)
    ]
    dimension = ImportedDimension(Lake(spark, str(tmp_path), [CITIES]), CITIES)
    dimension.versions.range_bytes = 15_000
    _, *middle_ranges, _ = dimension.versions.publish(
        frame(spark, DIMENSION_FIELDS, existing_rows)
    ).rows

    for batch in ([], [("u", 5, 1, 0, "Rome", None), ("c", 6, 2, 10**9, "Lima", None)]):
        apply(dimension, frame(spark, CITIES.change_fields, batch))
    assert middle_ranges and list(dimension.versions.head().rows[1:-1]) == middle_ranges
    updated_rows = [
        (0, *version[1:]) for version in versions(("Oslo", 1, 5), ("Rome", 5, None))
    ]
    assert_same_rows(
        dimension.versions.read(),
        [
            *updated_rows,
            *existing_rows[1:],
            (10**9, "Lima", None, ms_to_datetime(6), None, True),
        ],
    )


@pytest.mark.parametrize("crowded_rows", [1, 10**6], ids=["sliced", "whole"])
def test_scd2_overlap_count_excludes_adjacent_and_zero_length_versions(
    spark, crowded_rows
):
    minute_intervals = [
        (0, 10),
        (1, 2),
        (5, 6),
        (10, 11),
        (3, 3),
        (9, 4),
        (20, None),
        (20, None),
    ]
    invalid_rows = versions(
        *(
            ("Oslo", start * 60_000, end and end * 60_000)
            for start, end in minute_intervals
        )
    )
    valid_rows = [
        (2, *version[1:])
        for version in versions(("Oslo", 1, 2), ("Rome", 2, 3), ("Oslo", 7, None))
    ]
    violations_df = history_faults(
        frame(spark, DIMENSION_FIELDS, invalid_rows + valid_rows), ["id"], crowded_rows
    )
    assert_same_rows(violations_df, [(1, 8, 2, 1, 0, 5)])
