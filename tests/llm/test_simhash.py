import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from changemill.llm.hamming import find_hamming_edges, spanning_forest
from changemill.llm.pigeonhole import (
    SearchPlan,
    bit_products,
    field_counts,
    group_bits,
    choose_partition_count,
)
from changemill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    preserves_other_columns,
    generate_text,
    collect_records,
)
from tests.llm.plain import (
    reference_close_pairs,
    reference_components,
    reference_fingerprint,
)

ORIGINAL_TEXT = generate_text(0, 900)
ROWS = [
    *((i, generate_text(i, 40)) for i in range(1, 30)),
    *(
        (100 + i, replace_words(ORIGINAL_TEXT, *range(0, 40 * i, 40)))
        for i in range(12)
    ),
    *(
        (200 + i, generate_text(7, 40).replace("ba", "BA").replace(" ", "\n "))
        for i in range(40)
    ),
    (300, generate_text(300, 60_000)),
    (301, "two words"),
    (302, "ÄÖ x"),
    (303, "äö x"),
    (None, ORIGINAL_TEXT),
    *EDGE_CASE_ROWS,
]


def reference_groups():
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    components = reference_components(
        fingerprints, reference_close_pairs(set(fingerprints), 3)
    )
    members = [
        [
            doc_id
            for (doc_id, _), other_fp in zip(ROWS, fingerprints)
            if other_fp in components[fp]
        ]
        for fp in fingerprints
    ]
    group_ids = [
        min((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in members
    ]
    return [
        (row[0], fp, group_id, len(ids), min(components[fp]))
        for row, fp, group_id, ids in zip(ROWS, fingerprints, group_ids, members)
    ]


def generate_skewed_fingerprints():
    """Generate one large cluster of fingerprints sharing 48 bits, plus scattered small clusters."""
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(60)]
    neighbours = [
        x ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for x in centres
        for flips in range(6)
    ]
    return np.unique(
        np.array(
            [*neighbours, *(centres[0] ^ rng.getrandbits(16) << 9 for _ in range(300))],
            np.uint64,
        )
    )


def make_search_plan(fingerprints, num_partitions):
    partitions = group_bits(
        bit_products(fingerprints), len(fingerprints), num_partitions
    )
    return SearchPlan.from_counts(partitions, 3, field_counts(fingerprints, partitions))


def test_groups_match_all_pairs_reference(spark):
    actual = [
        tuple(row.values())
        for row in collect_records(
            find_near_duplicate_groups(make_documents_df(spark, ROWS))
        )
    ]
    expected = reference_groups()
    assert Counter(
        (doc_id, fp % 2**64, group_id, size) for doc_id, fp, group_id, size in actual
    ) == Counter(row[:4] for row in expected)
    assert len({fp for _, fp, group_id, _, _ in expected if group_id == 100}) > 2


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated = collect_records(drop_near_duplicates(make_documents_df(spark, ROWS)))
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        {row[4]: row[2] for row in reference_groups()}.values()
    )
    assert preserves_other_columns(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("distance", "partitions"), [(0, None), (3, 2), (3, 4), (5, 3)]
)
def test_connected_components_match_all_pairs_reference_with_tiled_buckets(
    spark, distance, partitions
):
    fingerprints = generate_skewed_fingerprints().view(np.int64).tolist()
    df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = find_hamming_edges(df, distance, partitions, tile_size=16).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_close_pairs(fingerprints, distance)
    )


def test_thresholds_minimize_cost_without_false_negatives():
    fingerprints = generate_skewed_fingerprints()
    plan = make_search_plan(fingerprints, 4)
    costs = np.array([plan.costs(fingerprints, bits) for bits in plan.partitions])
    thresholds = plan.thresholds(fingerprints)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    min_costs = np.min(
        [costs[range(4), allocation].sum(axis=0) for allocation in valid_allocations],
        axis=0,
    )
    assert (thresholds.sum(axis=0) == 3 - 4 + 1).all()
    assert np.allclose(
        np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(axis=(0, 1)),
        min_costs,
    )


def test_dense_cluster_skips_partitions_with_constant_bits():
    cluster = np.arange(60_000, dtype=np.uint64) << 20
    plan = make_search_plan(cluster, 4)
    assert sorted(plan.partitions[-1]) == list(range(20, 36))
    assert plan.thresholds(cluster[:1]).ravel().tolist() == [-1, -1, -1, 3]


def test_correlated_bits_share_a_partition():
    low_bits = np.random.default_rng(0).integers(0, 2**32, 2000, dtype=np.uint64)
    for bits in make_search_plan(low_bits << 32 | low_bits, 4).partitions:
        assert {(bit + 32) % 64 for bit in bits} == set(bits)


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [
        choose_partition_count(size, 3) for size in (10**5, 10**8, 10**11)
    ] == [4, 3, 2]


def test_spanning_forest_has_one_edge_per_non_root_node():
    nodes, roots = spanning_forest(np.array([5, 4, 3, 5, 9]), np.array([4, 3, 2, 2, 8]))
    assert dict(zip(nodes, roots)) == {3: 2, 4: 2, 5: 2, 9: 8}
