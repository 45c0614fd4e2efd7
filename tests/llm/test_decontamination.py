import random
from collections import Counter

import pytest

from changemill.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    flag_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    preserves_other_columns,
    generate_text,
    collect_records,
)

# Synthetic benchmark items.
QUESTION = generate_text(1, 14)
PASSAGE = generate_text(2, 54)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, PASSAGE),
    (3, "quick quiz"),
    (4, None),
    (5, "?!"),
    (None, generate_text(3, 20)),
]
ROWS = [
    (1, f"{generate_text(10, 50_000)} {QUESTION} {generate_text(11, 50_000)}"),
    (2, f'It said: "{PASSAGE.upper().replace(" ", ",\n")}" {QUESTION}.'),
    (3, replace_words(PASSAGE, 10, 30)),
    (4, replace_words(PASSAGE, 10, 30, 53)),
    (5, "a Quick quiz for you"),
    (6, "a quick little quiz"),
    (7, generate_text(3, 20)),
    (None, QUESTION),
    (9006, QUESTION),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string").coalesce(
        1
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_flags_contaminated_documents_regardless_of_block_size(
    spark, benchmark, block_bytes
):
    flagged = collect_records(
        flag_contamination(
            make_documents_df(spark, ROWS), benchmark, block_bytes=block_bytes
        )
    )
    actual = [
        (row["doc_id"], tuple(row["item_ids"]), row["containment"])
        for row in flagged
        if row["contaminated"]
    ]
    expected = [
        (1, (1,), 1),
        (2, (1, 2), 1),
        (3, (2,), 0.8),
        (5, (3,), 1),
        (7, (), 1),
        (None, (1,), 1),
        (9006, (1,), 1),
    ]
    assert Counter(actual) == Counter(expected)
    assert len(flagged) == len(ROWS) and preserves_other_columns(flagged)


def test_preserves_uncontaminated_rows(spark, benchmark):
    clean_rows = collect_records(
        decontaminate(make_documents_df(spark, ROWS), benchmark)
    )
    assert Counter((row["doc_id"], row["text"]) for row in clean_rows) == Counter(
        [ROWS[3], ROWS[5], *EDGE_CASE_ROWS]
    )
    assert preserves_other_columns(clean_rows)


def test_handles_empty_tables(spark, benchmark):
    assert decontaminate(
        make_documents_df(spark, ROWS), benchmark.limit(0)
    ).count() == len(ROWS)
    assert flag_contamination(make_documents_df(spark, []), benchmark).isEmpty()


@pytest.mark.parametrize("share", [0.3, 0.8, 1.0])
def test_signature_index_matches_brute_force(share):
    rng = random.Random(share)
    items = [rng.choices("abc", k=rng.randint(1, 70)) for _ in range(80)]
    index = BenchmarkIndex(
        [(item_id, " ".join(words).encode()) for item_id, words in enumerate(items)],
        5,
        share,
    )

    def compute_containment(item, words):
        n = min(len(item), 5)
        item_ngrams, doc_ngrams = (
            {tuple(x[i : i + n]) for i in range(len(x) - n + 1)} for x in (item, words)
        )
        return len(item_ngrams & doc_ngrams) / len(item_ngrams)

    for length in (0, 1, 4, 5, 30, 100, 300, 400, 1000):
        words = rng.choices("abc", k=length)
        scores = {
            item_id: compute_containment(item, words)
            for item_id, item in enumerate(items)
        }
        assert dict(index.contained_in(" ".join(words).encode())) == {
            item_id: score for item_id, score in scores.items() if score >= share
        }
