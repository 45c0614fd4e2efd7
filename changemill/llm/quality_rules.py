"""Interpretable quality rules: two fixed base rules, followed by a decision list learned from labelled documents.

Counting, training and classification use built-in Spark expressions and aggregations; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.llm.decision_lists import DecisionList, learn_decision_list
from changemill.llm.frames import unpack_row, pack_row
from changemill.llm.text_statistics import COUNT_COLUMNS, compute_text_counts
from changemill.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

FEATURES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
    "distinct_word_share": "try_divide(n_distinct_words, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "sentence_marks_per_word": "try_divide(n_sentence_marks, n_words)",
    "mean_word_length": "try_divide(word_chars, n_words)",
    "words_per_line": "try_divide(n_words, n_lines)",
    "words": "n_words",
}


def classify_documents(
    docs: DataFrame, labels: DataFrame
) -> tuple[DecisionList, DataFrame]:
    """Learn rules from ``labels`` (``doc_id``, ``label``: 1 good, 0 bad) and classify all documents in a single scan.

    Returns the rules and, for each input row, its ``doc_id``, counts, ``base_failed``, ``kept`` and rejection
    ``reason``. Null or empty texts fail the base rules. Null ids and other label values are excluded from training;
    without usable labels, only the base rules apply. Duplicate rows are preserved and other columns are ignored.
    """
    counts_df = materialize(compute_text_counts(docs, "doc_id"), "counts")
    valid_labels_df = (
        labels.select("doc_id", "label").filter(F.col("label").isin(0, 1)).distinct()
    )
    training_df = counts_df.filter(_base_rejection_reason().isNull()).join(
        valid_labels_df, "doc_id"
    )
    rules = learn_decision_list(training_df, FEATURES, F.col("label") == 0)
    return rules, counts_df.withColumns(_classification_columns(rules))


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add count and classification columns using previously learned rules, replacing columns of the same name.

    This is a projection, so it needs no shuffle and also works on streaming DataFrames.
    """
    return unpack_row(
        compute_text_counts(docs, pack_row()),
        {name: F.col(name) for name in COUNT_COLUMNS} | _classification_columns(rules),
    )


def _base_rejection_reason() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return F.when(F.col("n_words") < MIN_WORDS, "too short").when(
        is_repetitive, "too repetitive"
    )


def _classification_columns(rules: DecisionList) -> dict[str, Column]:
    reason = F.coalesce(_base_rejection_reason(), rules.first_match())
    return {
        "base_failed": _base_rejection_reason().isNotNull(),
        "kept": reason.isNull(),
        "reason": reason,
    }
