import gc
import random
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changemill.llm.substrings import remove_duplicate_substrings
from changemill.llm.suffixes.anchors import COMMON_FLAG, Anchoring
from changemill.llm.suffixes.induction import SEPARATOR, iter_sorted_suffixes
from changemill.llm.suffixes.queues import BucketQueue, SpillStore
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    collect_records,
)
from tests.llm.plain import reference_substring_dedup

PASSAGE = generate_text(1, 80)
FOOTER = generate_text(2, 14)
ROWS = [
    *(
        (x, f"{generate_text(x, 30)}\n{FOOTER}\n{generate_text(x + 50, x)}")
        for x in range(10, 40)
    ),
    *(
        (x, f"{generate_text(x, 9)} {PASSAGE} {generate_text(-x - 500, 9)}")
        for x in (5, 3)
    ),
    *((x, generate_text(4, 300)) for x in (60, 61, 61)),
    (62, replace_words(generate_text(4, 300), 50, 53, 200)),
    (70, f"{generate_text(70, 20)} twice {generate_text(70, 20)}"),
    *((80 + x, f"{'<['[x]}{'0123456789' * 5}{'>]'[x]}") for x in range(2)),
    *((82 + x, f"{'<['[x]}{'abcdefg' * 7}{'>]'[x]}") for x in range(2)),
    *((84 + x, "ZYXWVUT" * 7 + "äö"[x]) for x in range(2)),
    (90, "-" * 200),
    (91, "-" * 5000),
    (92, generate_text(92, 60_000) + PASSAGE),
    (None, PASSAGE),
    *EDGE_CASE_ROWS,
]


def iter_dedup_results(result_df):
    for row in collect_records(result_df):
        assert row["text"] == row["kept"].decode(errors="replace")
        yield row["doc_id"], row["n_bytes"], tuple(
            bound for span in row["spans"] for bound in span.values()
        ), row["kept"]


def compute_sorted_suffixes(data, depth, store):
    text = store.tape(np.uint8)
    text.append(data)
    return iter_sorted_suffixes(text, depth)


def test_dedup_matches_reference_and_shuffles_texts_once(spark):
    result_df = remove_duplicate_substrings(make_documents_df(spark, ROWS))
    assert Counter(iter_dedup_results(result_df)) == Counter(
        reference_substring_dedup(ROWS, 50)
    )
    assert (
        get_physical_plan(result_df)
        .split("== Initial Plan ==")[0]
        .count("ReusedExchange")
        == 2
    )


@pytest.mark.parametrize(("length", "sample_bytes"), [(1, 1024), (7, 0), (12, 1024)])
def test_dedup_matches_reference_with_small_block_shard_and_memory_limits(
    spark, length, sample_bytes
):
    rng = random.Random(length)
    rows = [
        (rng.randrange(30), "".join(rng.choices("aab", k=rng.randrange(70))))
        for _ in range(30)
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), length, 64, 400, 32_000, sample_bytes
    )
    assert Counter(iter_dedup_results(result_df)) == Counter(
        reference_substring_dedup(rows, length)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_corpus_and_null_or_empty_texts(spark, rows):
    assert sorted(
        iter_dedup_results(remove_duplicate_substrings(make_documents_df(spark, rows)))
    ) == [(x, 0, (), b"") for x, _ in rows]


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    unit=st.binary(max_size=30)
    | st.lists(st.sampled_from(b"\x00ab\xff"), min_size=10, max_size=40).map(bytes),
    copies=st.integers(1, 4),
    depth=st.sampled_from([1, 4, 50]),
    memory_bytes=st.sampled_from([2_000, 8_000, 1_000_000]),
)
def test_induced_sort_computes_suffix_and_lcp_arrays(
    tmp_path_factory, unit, copies, depth, memory_bytes
):
    data = unit * copies + bytes(
        [*sorted(unit), *sorted(unit, reverse=True), SEPARATOR]
    )
    order = sorted(range(len(data)), key=lambda start: data[start:], reverse=True)

    def compute_lcp(left, right):
        return next(
            (
                offset
                for offset in range(depth)
                if not data[left + offset] == data[right + offset] != SEPARATOR
            ),
            depth,
        )

    blocks = compute_sorted_suffixes(
        data, depth, SpillStore(str(tmp_path_factory.mktemp("spill")), memory_bytes)
    )
    assert np.hstack([np.array(block) for block in blocks]).tolist() == [
        order,
        [0, *map(compute_lcp, order, order[1:])],
    ]


def test_suffix_sort_spills_to_disk_when_memory_budget_is_exceeded(tmp_path):
    data = generate_text(1, 9000).encode() * 2 + bytes([SEPARATOR])
    store = SpillStore(str(tmp_path), 400_000)
    suffix_count, previous_tail = 0, []
    tracemalloc.start()
    for positions, _ in compute_sorted_suffixes(data, 50, store):
        sampled_positions = [*previous_tail, *positions[::50].tolist()]
        assert all(
            data[left:] > data[right:] for left, right in pairwise(sampled_positions)
        )
        suffix_count = suffix_count + len(positions)
        previous_tail = sampled_positions[-1:]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    gc.collect()
    assert (
        suffix_count == len(data) and peak_bytes < 1_500_000 < store.spilled_bytes / 8
    )
    assert not list(tmp_path.iterdir())


def test_spilled_queue_pops_by_priority_then_insertion_order(tmp_path):
    store = SpillStore(str(tmp_path), 1024)
    queue = BucketQueue(store, np.int64)
    values = np.arange(2000)
    popped = []
    for batch in np.array_split(values, 30):
        queue.push(batch * 7 % 11 - 5, batch)
    while queue.lowest is not None:
        popped += np.concatenate(list(queue.pop().blocks())).tolist()
    assert (
        popped == sorted(values, key=lambda value: value * 7 % 11)
        and store.spilled_bytes > 10_000
    )


def test_substrings_overlapping_boilerplate_do_not_cause_anchor_skew():
    texts = [
        f"{generate_text(x, 20)} {FOOTER} {generate_text(x + 5000, 20)}".encode()
        for x in range(10, 1010)
    ]
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    starts, stops, _, anchors = Anchoring.from_sample(50, texts[:500]).runs(
        data, offsets
    )
    distinct_pairs = sorted(
        {
            (anchor, data[start : stop + 49])
            for anchor, start, stop in zip(anchors.tolist(), starts, stops)
        }
    )
    assert (anchors >= COMMON_FLAG).any()
    assert (
        max(
            len(list(passages))
            for _, passages in groupby(distinct_pairs, lambda pair: pair[0])
        )
        < 100
    )
