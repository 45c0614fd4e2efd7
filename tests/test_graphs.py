import random
from itertools import pairwise

import pytest

from changemill.operators.baskets import (
    basket_pagerank,
    find_frequent_pairs,
    build_memberships,
    count_cooccurring_items,
)
from changemill.operators.graph import find_component_roots
from changemill.reports.customers import resolve_identity_groups
from tests.builders import frame
from tests.comparison import assert_same_rows
from tests.plain import reference_pagerank, count_shared_baskets

_rng = random.Random(3)
BASKET_SIZES = [35, 20, 20, 9, *[1, 2, 3, 4] * 8]
BASKET_ITEMS = [
    (basket, item)
    for basket, size in enumerate(BASKET_SIZES)
    for item in _rng.sample(range(50), size)
] + [(99, 99)]


@pytest.fixture(scope="module")
def members(spark):
    return build_memberships(
        frame(
            spark,
            "basket bigint, item bigint",
            [*BASKET_ITEMS, *BASKET_ITEMS[:9], (None, 1), (1, None)],
        )
    )


@pytest.mark.parametrize("tile", [3, 100], ids=["big baskets", "small baskets"])
def test_frequent_pairs_cooccurrence_and_pagerank_match_all_pairs_reference(
    members, tile
):
    expected_pairs = [
        (a, b, count)
        for (a, b), count in count_shared_baskets(BASKET_ITEMS).items()
        if a < b and count > 1
    ]
    assert_same_rows(find_frequent_pairs(members, tile), expected_pairs)
    pagerank_df = basket_pagerank(members, 6, damping=0.85)
    expected = reference_pagerank(BASKET_ITEMS, steps=6)
    assert_same_rows(
        count_cooccurring_items(members, tile),
        [(item, degree) for item, degree, _ in expected],
    )
    assert_same_rows(
        pagerank_df, [(item, score) for item, _, score in expected], tolerance=1e-12
    )


def test_large_basket_avoids_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    memberships_df = build_memberships(
        large_basket_df.union(
            frame(spark, "basket bigint, item bigint", [(1, 5), (1, 6), (1, -1)])
        )
    )
    assert_same_rows(find_frequent_pairs(memberships_df), [(5, 6, 2)])
    degrees_df = count_cooccurring_items(memberships_df)
    assert_same_rows(
        degrees_df.groupBy("partners").count(),
        [(199_999, 199_998), (200_000, 2), (2, 1)],
    )


def test_pagerank_avoids_pair_explosion_for_identical_large_baskets(spark):
    memberships_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    score_stats_df = basket_pagerank(memberships_df, 1, damping=0.85).selectExpr(
        "count(*)", "min(score)", "max(score)"
    )
    assert_same_rows(score_stats_df, [(100_000, 1e-5, 1e-5)], tolerance=1e-9)


def test_long_chain_and_star_each_form_one_connected_component(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [*pairwise(chain), *((300, leaf) for leaf in range(200, 300)), (500, 500)]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 301)
    ]
    assert_same_rows(
        find_component_roots(frame(spark, "a int, b int", edges), "a", "b"), expected
    )


def test_accounts_are_linked_by_normalized_non_empty_emails(spark):
    # The email addresses are synthetic test data.
    account_emails = [
        (1, "a@example.org"),
        (2, " A@Example.org"),
        (2, "b@example.org"),
        (3, "b@example.org"),
        (4, " "),
        (5, ""),
    ]
    groups_df = resolve_identity_groups(
        frame(spark, "id bigint, email string", account_emails * 2)
    )
    assert_same_rows(groups_df, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)])
