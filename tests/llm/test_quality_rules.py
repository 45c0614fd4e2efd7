import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changemill.llm.decision_lists import DecisionList, Threshold, learn_decision_list
from changemill.llm.quality_rules import FEATURES, apply_rules, classify_documents
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_other_columns,
    reference_words,
    generate_text,
    collect_records,
)

LABEL_SCHEMA = "doc_id long, label int"
BASE_METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(doc_id, text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(3)
    rows = [
        *(
            (x, "".join(rng.choices(["a ", "b ", "a\n", "#\r\n", "\n"], k=x)))
            for x in range(60)
        ),
        (60, "a a a a a"),
        (61, "a a a a a a"),
        (62, f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}"),
        (63, f"{generate_text(1, 5)} {generate_text(2, 39)} {generate_text(1, 5)}"),
        (64, f"{generate_text(3, 60_000)}\n{generate_text(3, 9)}"),
        *EDGE_CASE_ROWS,
    ]
    classified_df = apply_rules(
        make_documents_df(spark, rows), DecisionList(FEATURES, [])
    )
    actual = collect_records(classified_df)
    assert Counter(
        tuple(row[name] for name in BASE_METRIC_COLUMNS) for row in actual
    ) == Counter(reference_base_metrics(*row) for row in rows)
    assert all(
        row["kept"] != row["base_failed"] for row in actual
    ) and preserves_other_columns(actual)
    assert not any(
        node in get_physical_plan(classified_df)
        for node in ("Python", "Pandas", "InArrow", "Exchange")
    )


def test_learned_rules_classify_unlabelled_documents(spark):
    # Synthetic low-quality text: symbols after every word, or all uppercase.
    transforms = [str, str, lambda text: text.replace(" ", "## "), str.upper]
    rows = [(x, transforms[x % 4](generate_text(x, 30 + x % 50))) for x in range(240)]
    labels = [(x, int(x % 4 < 2)) for x in range(160)] + [
        (0, 1),
        (None, 0),
        (161, None),
        (162, 7),
        (9001, 1),
    ]
    rules, classified_df = classify_documents(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    actual = collect_records(classified_df)
    assert {row["doc_id"] for row in actual if row["kept"]} == {
        x for x in range(240) if x % 4 < 2
    }
    assert len(actual) == len(rows + EDGE_CASE_ROWS) and len(rules.rules) == 2
    assert rules.sql().startswith("CASE WHEN") and all(
        row["kept"] == (row["reason"] is None) for row in actual
    )


def test_learns_conjunction_and_prunes_noise(spark):
    rng = random.Random(5)
    points = [
        (rng.random(), rng.random(), rng.choice([None, float("nan"), -1.0, 2.0]))
        for _ in range(3000)
    ]
    rows = [
        (x, y, z, (x > 0.6 and y <= 0.3) != (rng.random() < 0.03)) for x, y, z in points
    ]
    training_df = spark.createDataFrame(
        rows, "x double, y double, z double, bad boolean"
    ).coalesce(2)
    learned = learn_decision_list(
        training_df, {name: name for name in "xyz"}, F.col("bad"), max_rules=3
    )
    assert {condition[:2] for condition in learned.rules[0][:2]} == {
        ("x", ">"),
        ("y", "<="),
    }
    assert (
        training_df.where(
            learned.first_match().isNotNull() != F.expr("x > 0.6 AND y <= 0.3")
        ).count()
        < 45
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 20)), (2, None)]])
def test_only_base_rules_apply_without_labels(spark, rows):
    rules, classified_df = classify_documents(
        make_documents_df(spark, rows), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert not rules.rules
    assert dict(classified_df.select("doc_id", "kept").collect()) == {
        doc_id: text is not None for doc_id, text in rows
    }


def test_json_round_trip_preserves_rules_and_order():
    uppercase_rule = (
        Threshold("capital_share", ">", 0.3),
        Threshold("words", "<=", 120.0),
    )
    rules = DecisionList(
        FEATURES, [uppercase_rule, (Threshold("digit_share", ">", 0.1 + 0.2),)]
    )
    assert DecisionList.from_json(rules.to_json()) == rules
