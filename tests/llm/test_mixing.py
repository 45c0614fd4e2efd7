import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from changemill.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    mix_sources,
    plan_mix,
    compute_cumulative_quotas,
    allocate_sainte_lague,
)
from changemill.llm.queries import rotating_weights
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_other_columns,
    reference_words,
    generate_text,
    collect_records,
)

RECIPE = MixConfig(rotating_weights, shards=4)
ROWS = [
    *((x, generate_text(x, 20 + x % 61), "Web") for x in range(400)),
    (400, generate_text(0, 30_000), "Web"),
    *((500 + x, generate_text(x, 100), "books") for x in range(200)),
    *((800 + x, generate_text(x, 50), "état") for x in range(10)),
    (900, "", "éz"),
    *((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS),
]


def sum_by_source(pairs):
    totals = Counter()
    for source, value in pairs:
        totals[source] += value
    return totals


@pytest.fixture(scope="module")
def planned(spark):
    return collect_records(plan_mix(make_documents_df(spark, ROWS), RECIPE))


def test_sources_meet_their_capped_targets(planned):
    sizes = sum_by_source(
        (source, len(reference_words(text))) for _, text, source in ROWS
    )
    remaining_budget = sizes.total() - 3 * sizes["état"] - 3 * sizes[None]
    targets = {
        "Web": remaining_budget / 3,
        "books": remaining_budget * 2 / 3,
        "état": 1500,
        "éz": 0,
        None: 3 * sizes[None],
    }
    assert {row["source"]: row["source_size"] for row in planned} == sizes
    assert {row["source"]: row["target"] for row in planned} == pytest.approx(targets)
    assert sum_by_source(
        (row["source"], row["taken"]) for row in planned
    ) == pytest.approx(targets, rel=0.002)
    assert len(planned) == len(ROWS) and preserves_other_columns(planned)


def test_documents_repeat_only_after_a_full_epoch(planned):
    epoch_bounds = {
        "Web": (0, 1),
        "books": (2, 3),
        "état": (3, 3),
        "éz": (0, 0),
        None: (3, 3),
    }
    for row in planned:
        min_epochs, max_epochs = epoch_bounds[row["source"]]
        assert min_epochs * row["size"] <= row["taken"] <= max_epochs * row["size"]
        assert all(
            0 <= piece["start"] < piece["stop"] <= row["size"]
            for piece in row["pieces"]
        )


def test_shards_have_same_source_proportions(planned):
    pieces = [
        (row["source"], *piece.values()) for row in planned for piece in row["pieces"]
    ]
    word_counts = sum_by_source(
        ((source, shard), stop - start) for source, shard, start, stop in pieces
    )
    targets = {row["source"]: row["target"] for row in planned}
    assert all(
        abs(word_counts[source, shard] - target / 4) <= 2
        for source, target in targets.items()
        for shard in range(4)
    )


def test_sampling_depends_on_seed_not_input_order(spark, planned):
    def count_allocations(rows):
        return Counter((row["doc_id"], row["taken"]) for row in rows)

    shuffled_df = make_documents_df(spark, ROWS[::-1]).repartition(3)
    assert count_allocations(
        collect_records(plan_mix(shuffled_df, RECIPE))
    ) == count_allocations(planned)
    assert count_allocations(
        collect_records(
            plan_mix(shuffled_df, MixConfig(rotating_weights, shards=4, seed=1))
        )
    ) != count_allocations(planned)


def test_prunes_unselected_text_column_before_shuffle(spark):
    plan = get_physical_plan(
        plan_mix(make_documents_df(spark, ROWS[:5]), RECIPE).select(
            "doc_id", "taken", "pieces"
        )
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        re.search(r"\b(row|text)#", columns) for columns in exchange_inputs
    )


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    mixed = collect_records(
        mix_sources(
            make_documents_df(spark, ROWS),
            MixConfig({"books": 1, "état": 5}, volume=0.2),
        )
    )
    total_words = sum(len(reference_words(row[1])) for row in ROWS)
    assert Counter(row["source"] for row in mixed) == {
        "état": 30,
        "books": pytest.approx(total_words / 500 - 15, abs=1.5),
    }
    assert {(row["doc_id"], row["text"], row["source"]) for row in mixed} <= set(
        ROWS
    ) and preserves_other_columns(mixed)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    assert [
        row["taken"]
        for row in collect_records(plan_mix(make_documents_df(spark, rows), RECIPE))
    ] == [0] * len(rows)


@pytest.mark.parametrize(
    "recipe",
    [
        RECIPE,
        MixConfig({"books": 0.1, "état": 0.7, "host3": 0.3}, volume=5.0, shards=3),
        MixConfig({}, shards=2),
    ],
    ids=["ties", "all capped", "no weights"],
)
def test_distributed_planning_matches_single_process_planning(
    spark, monkeypatch, recipe
):
    def collect_mix_plan():
        return Counter(
            map(
                str,
                plan_mix(docs, recipe)
                .select("doc_id", "source_size", "target", "pieces")
                .collect(),
            )
        )

    docs = make_documents_df(
        spark,
        ROWS
        + [
            (1000 + x, generate_text(x, 1 + x % 4 * 300), f"host{x}") for x in range(60)
        ],
    )
    single_process_plan = collect_mix_plan()
    monkeypatch.setattr("changemill.llm.mixing.MAX_QUOTAS", 8)
    assert collect_mix_plan() == single_process_plan


def test_sainte_lague_matches_sequential_seat_allocation():
    rng = random.Random(4)
    assert allocate_sainte_lague([53, 24, 23], 7) == [3, 2, 2]
    for _ in range(60):
        votes = [1, *rng.choices([0, 1, 3, 5, 15, 1000], k=rng.randint(0, 6))]
        expected = [0] * len(votes)
        for seats in range(40):
            assert allocate_sainte_lague(votes, seats) == expected
            expected[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
                )
            ] += 1


def test_quotas_produce_equal_sized_shards():
    quotas = compute_cumulative_quotas(
        [Fraction(70), Fraction(20), Fraction(30)], block=10, shards=3
    )
    assert quotas == [[0, 2, 5, 7], [0, 1, 1, 2], [0, 1, 2, 3]]


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert compute_capped_targets([1, 1, 2, 0], [1000, 28, 10, 50], Fraction(100)) == [
        62,
        28,
        10,
        0,
    ]
