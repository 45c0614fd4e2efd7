"""All email addresses in this module are synthetic test data."""

import pytest

from changemill.operators.quality import split_by_validity, with_dq_failures
from changemill.plans.gate import check_run, evaluate_runs
from changemill.plans.intake import quarantine_invalid
from changemill.shop import CUSTOMERS, ORDERS, SHOP_TABLES
from changemill.sources.versioned import CommitMarker
from tests.builders import (
    CITIES,
    make_change,
    generate_city_changes,
    make_customer,
    frame,
    order,
)
from tests.comparison import assert_same_rows


def test_email_rule_requires_full_match_except_for_deletes(spark):
    invalid_emails = [
        "a@@example.org",
        "a@example.org\n",
        " a@example.org",
        "ä@example.org",
        "a@example.o",
        "",
        None,
    ]
    cases = [
        ("c", "A.b+c@Example.ORG", []),
        ("d", "junk", []),
        *(("u", email, ["email_format"]) for email in invalid_emails),
    ]
    changes_df = frame(
        spark,
        CUSTOMERS.change_fields,
        [make_change(op, 1, make_customer(1, email=email)) for op, email, _ in cases],
    )
    assert_same_rows(
        with_dq_failures(changes_df, CUSTOMERS).select("op", "email", "dq_failures"),
        cases,
    )


def test_all_failed_rules_are_listed_in_declaration_order(spark):
    changes = [
        make_change("c", 1, order(1, total_amount=0.0)),
        make_change("c", 2, order(2, status="Paid", total_amount=-0.01)),
        make_change(None, 3, {}),
    ]
    valid_df, rejected_df = split_by_validity(
        frame(spark, ORDERS.change_fields, changes), ORDERS
    )
    assert valid_df.columns == list(ORDERS.change_fields)
    assert_same_rows(valid_df.select("lsn"), [(1,)])
    assert_same_rows(
        rejected_df.select("lsn", "dq_failures"),
        [
            (2, "amount_non_negative,status_known"),
            (3, "id_not_null,customer_fk_present,amount_non_negative,status_known"),
        ],
    )


def test_all_rows_pass_when_table_has_no_rules(spark):
    changes_df = frame(spark, CITIES.change_fields, generate_city_changes(0))
    assert_same_rows(
        with_dq_failures(changes_df, CITIES).select("dq_failures").distinct(), [([],)]
    )
    assert split_by_validity(changes_df, CITIES)[1].isEmpty()


def test_quarantine_keeps_duplicate_rows_and_is_idempotent_per_batch(spark, lake):
    changes_df = frame(
        spark,
        ORDERS.change_fields,
        [make_change("c", 1, order(1)), *[make_change("c", 2, order(None))] * 2],
    )
    for batch_id in (0, 0, 1):
        assert (
            quarantine_invalid(
                lake, ORDERS, changes_df, CommitMarker("loader", batch_id)
            ).count()
            == 1
        )
    assert lake.quarantine(ORDERS).read().count() == 4


def test_quality_gate_uses_unrounded_quarantine_rate_of_worst_table(spark):
    stats = [
        (1, "orders", 1000, 50),
        (1, "products", 0, 0),
        (2, "orders", 10**9, 50_000_001),
        (3, "aaa", 3, 1),
        (3, "order_items", 6, 2),
        (3, "products", 9, 3),
        (4, None, None, None),
        (5, "customers", 0, 1),
        (5, "orders", None, 9),
    ]
    schema = "run_id int, source_table string, events long, quarantined long"
    result_df = evaluate_runs(frame(spark, schema, stats), SHOP_TABLES)
    assert_same_rows(
        result_df.drop("threshold_pct"),
        [
            (1, "orders", 5.0, "PASS"),
            (2, "orders", 5.0, "FAIL"),
            (3, "products", 33.333, "FAIL"),
            (4, None, None, "ERROR"),
            (5, "customers", 100.0, "FAIL"),
        ],
    )


@pytest.mark.parametrize(
    ("run_id", "threshold", "status"),
    [(None, 5, "FAIL"), (None, 7.0, "PASS"), (1, 5, "PASS"), (9, 5, "ERROR")],
)
def test_check_run_evaluates_stored_run_and_defaults_to_latest(
    lake, run_id, threshold, status
):
    for stored_run_id, quarantined in ((1, 0), (2, 7)):
        lake.rebuild_stats.add(
            [
                dict(
                    run_id=stored_run_id,
                    source_table="orders",
                    events=100,
                    quarantined=quarantined,
                )
            ]
        )
    assert check_run(lake, run_id, threshold).status == status


def test_check_run_returns_error_status_without_statistics(lake):
    assert check_run(lake).status == "ERROR"
