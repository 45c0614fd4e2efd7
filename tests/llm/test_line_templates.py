from collections import Counter

import pyarrow.parquet as pq
import pytest

from changemill.llm.line_templates import (
    TemplateTree,
    drop_boilerplate_lines,
    find_boilerplate_lines,
)
from changemill.llm.queries_sql import TEXTS_WITHOUT_BOILERPLATE_SQL
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_other_columns,
    generate_text,
    collect_records,
)

TREE = TemplateTree(min_documents=4)
NAMES = ("Ada", "Bo", "Cy", "Di", "Ed", "Flo")

# Each case is (doc_id, input text, expected text after boilerplate removal).
CASES = [
    *(
        (
            x,
            f"Page {x} of 12\n{generate_text(x, 30)}\n\nAll  rights reserved.\r",
            f"{generate_text(x, 30)}\n",
        )
        for x in range(5)
    ),
    *(
        (10 + x, f"Posted by {name} in the forum\nkept {name}", f"kept {name}")
        for x, name in enumerate(NAMES)
    ),
    (20, "Posted by mistake and never read", "Posted by mistake and never read"),
    (21, "All rights\treserved.", ""),
    *(
        (
            30 + x,
            "in three documents\nin three documents",
            "in three documents\nin three documents",
        )
        for x in range(3)
    ),
    *[(40, "one row five times", "one row five times")] * 5,
    *((50 + x, f"{x} {x + 1}.5", f"{x} {x + 1}.5") for x in range(5)),
    (60, "Page 1 of 2\nonly here\n" * 20_000, "only here\n" * 20_000),
    (61, "x" * 300_000 + " 1", "x" * 300_000 + " 1"),
    (None, "no id\nPage 3 of 4", "no id"),
    *((doc_id, text, text) for doc_id, text in EDGE_CASE_ROWS),
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, [case[:2] for case in CASES])


def test_drops_only_lines_matching_recurring_templates(docs):
    cleaned = collect_records(drop_boilerplate_lines(docs, TREE))
    assert Counter((row["doc_id"], row["text"]) for row in cleaned) == Counter(
        (doc_id, expected) for doc_id, _, expected in CASES
    )
    counts = {row["doc_id"]: (row["n_lines"], row["n_dropped"]) for row in cleaned}
    assert [counts[doc_id] for doc_id in (0, 21, 60, 9001, 9002)] == [
        (4, 2),
        (1, 1),
        (40_001, 20_000),
        (0, 0),
        (1, 0),
    ]
    assert preserves_other_columns(cleaned)


def test_variable_fields_become_wildcards(docs):
    template_counts = (
        find_boilerplate_lines(docs, TREE)
        .select("template", "n_documents")
        .distinct()
        .collect()
    )
    assert dict(template_counts) == {
        "Page <*> of <*>": 7,
        "All rights reserved.": 6,
        "Posted by <*> in the forum": 6,
    }


def test_empty_input_returns_no_documents(spark):
    assert drop_boilerplate_lines(make_documents_df(spark, [])).isEmpty()


def test_duplicate_documents_drop_only_lines_shared_with_distinct_texts(spark):
    bodies = [generate_text(0, 30)] * 20 + [generate_text(x, 30) for x in (1, 2, 3)]
    docs = make_documents_df(
        spark, [(x, f"{body}\nAll rights reserved.") for x, body in enumerate(bodies)]
    )
    assert dict(
        drop_boilerplate_lines(docs, TREE).select("doc_id", "text").collect()
    ) == dict(enumerate(bodies))


def make_word(number):
    """Encode a number as a synthetic word with no digits."""
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


# Synthetic bylines that all route to the same leaf of the template tree.
SKEWED_LEAF_CASES = {
    "a hot template": [
        *(f"Posted by {make_word(x)} in the forum" for x in range(500)),
        *(f"Posted by {make_word(x)} on our blog" for x in range(10)),
    ],
    "six templates": [
        f"Posted by {make_word(x)} {make_word(x % 6)} {make_word(x % 6)} {make_word(x % 6)}"
        for x in range(60)
    ],
    "more templates than names": [
        f"Posted by {make_word(x)} {make_word(y)} {make_word(y)} {make_word(y)}"
        for x in range(10)
        for y in range(30)
    ],
    "two fields shared with a hot template": [
        *(
            f"Posted by {make_word(x)} {make_word(y)} in the forum"
            for x in range(30)
            for y in range(30)
        ),
        *(f"Posted by {make_word(x)} {make_word(x)} in our blog" for x in range(10)),
    ],
    "two fields shared by many templates": [
        f"Posted by {make_word(x % 4)} {make_word(x // 4)} {make_word(y)} {make_word(y)} {make_word(y)}"
        for x in range(16)
        for y in range(30)
    ],
    "two common fields": [
        f"Posted by {make_word(x)} from {make_word(y)} today"
        for x in range(12)
        for y in range(12)
    ],
}


@pytest.mark.parametrize("leaf", SKEWED_LEAF_CASES)
def test_drops_all_templates_in_skewed_leaf(spark, tmp_path, leaf):
    retained_lines = [
        "Posted by mistake and never read",
        *(f"Posted by {make_word(x)} just nine times" for x in range(9)),
    ]
    docs = make_documents_df(
        spark, list(enumerate(retained_lines + SKEWED_LEAF_CASES[leaf]))
    )
    cleaned = (
        drop_boilerplate_lines(docs)
        .select("doc_id", "n_lines", "n_dropped", "text")
        .toArrow()
    )
    assert cleaned.sort_by("doc_id")["text"].to_pylist() == retained_lines + [""] * len(
        SKEWED_LEAF_CASES[leaf]
    )
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    assert_matches_sql(cleaned, str(tmp_path), TEXTS_WITHOUT_BOILERPLATE_SQL)
