import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from changemill.llm.sharding import assign_shards, pack_bins, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_other_columns,
    reference_words,
    generate_text,
    collect_records,
)

RNG = random.Random(2)
ROWS = [
    *((x, generate_text(x, int(RNG.lognormvariate(3.5, 1)) + 3)) for x in range(3000)),
    *((3000 + x, generate_text(x % 5, 50)) for x in range(100)),
    (4000, generate_text(0, 20_000)),
    *EDGE_CASE_ROWS,
]


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    return shards


def compute_shard_skew(shards):
    """Return the maximum relative deviation from the mean shard size in bytes, words and rows."""
    texts_by_shard = [[row["text"] or "" for row in rows] for rows in shards.values()]
    loads = np.array(
        [
            np.sum(
                [(len(x.encode()) + 1, len(reference_words(x)), 1) for x in texts],
                axis=0,
            )
            for texts in texts_by_shard
        ]
    )
    return abs(loads / loads.mean(axis=0) - 1).max(axis=0)


def find_shards_for_text(rows, text):
    return {row["shard"] for row in rows if (row["text"] or "") == text}


@pytest.fixture(scope="module")
def placed(spark):
    return collect_records(
        assign_shards(make_documents_df(spark, ROWS), 4, lane_depth=250)
    )


def test_all_rows_get_unique_contiguous_slots(placed):
    assert Counter((row["doc_id"], row["text"]) for row in placed) == Counter(
        ROWS
    ) and preserves_other_columns(placed)
    assert group_by_shard(placed).keys() == set(range(4))
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in group_by_shard(placed).values()
    )


def test_shards_are_balanced_by_bytes_tokens_and_rows(placed):
    assert (compute_shard_skew(group_by_shard(placed)) < [0.01, 0.01, 0.1]).all()


def test_identical_texts_share_a_shard(placed):
    assert all(
        len(find_shards_for_text(placed, text)) == 1
        for text in ["", *(generate_text(x, 50) for x in range(5))]
    )


def test_assignment_is_independent_of_input_order(spark, placed):
    reordered = collect_records(
        assign_shards(
            make_documents_df(spark, ROWS[::-1]).repartition(3), 4, lane_depth=250
        )
    )
    assert Counter(tuple(row.values()) for row in reordered) == Counter(
        tuple(row.values()) for row in placed
    )


def test_oversized_group_is_split_across_shards(spark):
    rows = ROWS[:2000] + [(5000 + x, generate_text(1, 60)) for x in range(1000)]
    assignments = collect_records(assign_shards(make_documents_df(spark, rows), 8))
    assert (
        len(find_shards_for_text(assignments, generate_text(1, 60))) > 2
        and compute_shard_skew(group_by_shard(assignments))[0] < 0.01
    )


def test_pack_bins_selects_bin_with_highest_dot_product():
    residual = np.array([[9.0, 1.0], [4.0, 8.0]])
    assert pack_bins(
        np.array([[1.0, 3.0], [4.0, 1.0]]), residual, np.ones(2)
    ).tolist() == [1, 0]
    assert residual.tolist() == [[5, 0], [3, 5]]


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        spark.range(100).selectExpr("int(id % 2) AS shard", "49 - id div 2 AS slot"),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 16).isEmpty()
