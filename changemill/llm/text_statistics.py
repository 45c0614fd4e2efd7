"""Counts that describe a text, computed within its row by built-in functions alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.llm.text import WORD_PATTERN, null_to_empty, split_words

REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_sentence_marks",
)

_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_sentence_marks": "[.!?]",
}


def compute_text_counts(rows: DataFrame, carried: Column | str) -> DataFrame:
    """One column of the rows, followed by the ``COUNTS`` of their whole ``text``; all 0 for a null text.

    ``word_chars`` are the code points in words. Only lines with a word count, and ``n_dup_lines`` are those that equal
    an earlier one. ``n_repeat_words`` are the words in any window of five that occurs twice or more.
    """
    lines = F.filter(
        F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    split = rows.select(
        carried,
        null_to_empty("text").alias("text"),
        split_words("text").alias("words"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        **{
            name: F.regexp_count("text", F.lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    }
    # Each array gets a column of its own, so that it is computed once however often the next step mentions it.
    steps = split.withColumn("windows", _sorted_windows(F.col("words")))
    steps = steps.withColumn("repeat_starts", _repeat_starts(F.col("windows")))
    return steps.select(
        split.columns[0],
        *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
    )


def _sorted_windows(tokens: Column) -> Column:
    """All windows with their start, sorted by their words; none if their hashes show that no two are equal."""
    count = F.size(tokens) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(0), count - 1)

    def window(start: Column) -> list[Column]:
        return [tokens[start + step] for step in range(REPEAT_WINDOW)]

    hashes = F.transform(starts, lambda start: F.xxhash64(*window(start)))
    spelled = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", *window(at)).alias("words"), at.alias("start")
        ),
    )
    some_equal = F.when(count > 1, F.size(F.array_distinct(hashes)) < count)
    return F.when(some_equal, F.sort_array(spelled)).otherwise(F.array())


def _repeat_starts(windows: Column) -> Column:
    def both_if_equal(window: Column, following: Column) -> Column:
        return F.when(
            window["words"] == following["words"],
            F.array(window["start"], following["start"]),
        )

    return F.sort_array(
        F.flatten(
            F.array_compact(F.zip_with(windows, _shift_left(windows), both_if_equal))
        )
    )


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words up to the next one's start, or all of its own."""
    gaps = F.zip_with(
        starts, _shift_left(starts), lambda start, following: following - start
    )
    return F.aggregate(
        gaps, F.lit(0), lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW))
    )


def _shift_left(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))
